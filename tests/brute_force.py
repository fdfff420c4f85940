"""Brute-force reference implementations of the library's Spark operators, written directly from the definitions."""

import csv
import json
import math
import re
from datetime import datetime
from functools import cache
from itertools import groupby, pairwise

import numpy as np


def lines(text: str | None) -> list[str]:
    return [
        line
        for line in re.split(r"\r?\n", (text or "").removeprefix("\ufeff"))
        if line.strip(" ")
    ]


def number(text: str | None) -> float | None:
    match = re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    )
    return float(text) if match and math.isfinite(float(text)) else None


def parse_timestamp(text: object, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            if datetime.strptime(str(text), fmt).strftime(fmt) == text:
                return datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def parse_csv(
    text: str, rename=lambda header: header
) -> tuple[list[str], list[dict]] | None:
    """Parse CSV into distinct column names and row dicts. Duplicate names resolve to the leftmost column."""
    if not lines(text):
        return None
    header, *body = (next(csv.reader([line])) for line in lines(text))
    header = rename(header)
    padded = [[*cells, *[""] * len(header)] for cells in body]
    rows = [
        {name: cells[header.index(name)] or None for name in header} for cells in padded
    ]
    return list(dict.fromkeys(header)), rows


def parse_strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            (text or "").removeprefix("\ufeff"), parse_constant=reject_constant
        )
    except ValueError:
        return None


def json_field(text: str | None, name: str):
    body = parse_strict_json(text)
    return body.get(name) if isinstance(body, dict) else None


def is_json_number(value: object) -> bool:
    return type(value) in (int, float)


def get_endpoint_requests(tables: dict, endpoint: str) -> list[dict]:
    requests_by_id = {
        row["request_id"]: row for row in tables["service_requests"].to_pylist()
    }
    return [row for row in requests_by_id.values() if row["endpoint"] == endpoint]


def parse_valid_samples(text: str) -> np.ndarray | None:
    samples = [[number(field) for field in line.split(",")] for line in lines(text)]
    is_complete = len(samples) >= 4 and all(
        len(sample) == 4 and None not in sample for sample in samples
    )
    return (
        np.array(samples)
        if is_complete and all(p[0] <= q[0] for p, q in pairwise(samples))
        else None
    )


def safe_ratio(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator > 1e-10 else 0.0


def rms(values: np.ndarray) -> float:
    return math.sqrt(values @ values / len(values))


@cache
def fourier_matrix(size: int) -> np.ndarray:
    return np.exp(-2j * np.pi * np.arange(size) / size)[
        np.outer(np.arange(size), np.arange(size)) % size
    ]


def fourier(values: np.ndarray) -> np.ndarray:
    """Compute the DFT by matrix multiplication, falling back to the FFT when the matrix would be too large."""
    return (
        fourier_matrix(len(values)) @ values
        if len(values) <= 1200
        else np.fft.fft(values)
    )


def phase_features(x: np.ndarray, sample_rate: float) -> dict:
    n = len(x)
    centred = x - x.mean()
    diffs = x[1:] - x[:-1]
    quartiles = np.quantile(x, [0.25, 0.5, 0.75])
    levels = [level for level, _ in groupby(abs(x))]
    peaks = [
        middle
        for left, middle, right in zip(levels, levels[1:], levels[2:])
        if left < middle > right
    ]
    heights = np.array(peaks or [0.0])
    spectrum = fourier(x)
    bin_width = 1 / (n * (1 / sample_rate))
    one_sided = spectrum * [
        1 if k in (0, n / 2) else 2 if k < n / 2 else 0 for k in range(n)
    ]
    envelope = abs(fourier(one_sided.conj())) / n
    power = abs(spectrum[: n // 2]) ** 2 / n
    freqs = np.arange(n // 2) * bin_width
    magnitudes = {
        h: abs(spectrum[k]) if (k := math.floor(50 * h / bin_width)) < n // 2 else 0.0
        for h in range(1, 11)
    }
    distortion = sum(magnitudes[h] ** 2 / n for h in range(2, 11))
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(np.full(48, np.nan), x), 50
    )
    return {
        **{
            "mean": x.mean(),
            "std": x.std(),
            "var": x.var(),
            "min": x.min(),
            "max": x.max(),
            "range": np.ptp(x),
        },
        **{
            "rms": rms(x),
            "energy": x @ x,
            "power": x @ x / n,
            "iqr": quartiles[2] - quartiles[0],
        },
        **dict(zip(("q25", "q50", "q75"), quartiles)),
        "skewness": (centred**3).mean() / x.var() ** 1.5 if np.ptp(x) else None,
        "kurtosis": (centred**4).mean() / x.var() ** 2 - 3 if np.ptp(x) else None,
        "td_zero_crossings": sum(
            math.copysign(1, p) != math.copysign(1, q) for p, q in pairwise(x)
        ),
        **{
            "td_peak_count": len(peaks),
            "td_peak_mean": heights.mean(),
            "td_peak_max": heights.max(),
        },
        **{
            "td_peak_std": heights.std(),
            "td_diff_std": diffs.std(),
            "td_crest_factor": safe_ratio(abs(x).max(), rms(x)),
        },
        **dict.fromkeys(("td_diff_mean", "mean_rate_change"), abs(diffs).mean()),
        **dict.fromkeys(("td_diff_max", "max_rate_change"), abs(diffs).max()),
        **{"td_envelope_mean": envelope.mean(), "td_envelope_std": envelope.std()},
        **{
            "freq_fundamental_mag": magnitudes[1],
            "freq_fundamental_power": magnitudes[1] ** 2 / n,
        },
        **{f"freq_harmonic_{h}_power": magnitudes[h] ** 2 / n for h in range(2, 11)},
        **{
            "freq_total_harmonic_power": distortion,
            "freq_thd": safe_ratio(distortion, magnitudes[1] ** 2 / n) ** 0.5,
        },
        **{
            f"freq_band_{index}_power": power @ ((low <= freqs) & (freqs <= high))
            for index, (low, high) in enumerate(
                pairwise([0, 50, 150, 250, 500, 1000, 5000])
            )
        },
        "freq_spectral_centroid": freqs @ power / (power.sum() or 1),
        "freq_spectral_rolloff": freqs[np.argmax(power.cumsum() >= 0.85 * power.sum())],
        "freq_spectral_flux": sum((q - p) ** 2 for p, q in pairwise(power)),
        "std_variation": np.nanstd(windows, axis=1, ddof=1).std(),
        **{
            "dc_component": abs(x.mean()),
            "second_harmonic_ratio": safe_ratio(magnitudes[2], magnitudes[1]),
        },
    }


def capture_features(samples: np.ndarray, rate: float = 10_000) -> dict:
    currents = dict(zip("abc", np.asarray(samples, dtype=float)[:, 1:].T))
    features = {
        f"{p}_{name}": value
        for p, x in currents.items()
        for name, value in phase_features(x, rate).items()
    }
    for pair in ("ab", "ac", "bc"):
        x, y = (currents[phase] for phase in pair)
        corr = (
            ((x - x.mean()) * (y - y.mean())).mean() / (x.std() * y.std())
            if np.ptp(x) and np.ptp(y)
            else 0.0
        )
        metrics = {
            "correlation": corr,
            "rms_ratio": safe_ratio(rms(x), rms(y)),
            "diff_max": abs(x - y).max(),
        }
        metrics |= {"max_ratio": safe_ratio(abs(x).max(), abs(y).max())}
        metrics |= dict.fromkeys(("diff_rms", "fault_indicator"), rms(x - y))
        features |= {f"{pair}_{name}": value for name, value in metrics.items()}
    a, b, c = currents.values()
    common_rms = rms((a + b + c) / 3)
    diff_rms = math.sqrt((((a - b) ** 2 + (b - c) ** 2 + (a - c) ** 2) / 18).mean())
    features |= dict.fromkeys(
        ("positive_seq_rms", "ground_fault_indicator"), common_rms
    )
    features |= dict.fromkeys(("negative_seq_rms", "zero_seq_rms"), diff_rms)
    return features | dict.fromkeys(
        ("negative_seq_ratio", "zero_seq_ratio"), safe_ratio(diff_rms, common_rms)
    )


@cache
def file_features(text: str) -> dict | None:
    samples = parse_valid_samples(text)
    return None if samples is None else capture_features(samples)


def mutual_information(x: np.ndarray, labels: np.ndarray) -> float:
    def mean_digamma(counts) -> float:
        return (
            np.cumsum([0, *1 / np.arange(1, len(labels))])[np.subtract(counts, 1)]
            - np.euler_gamma
        ).mean()

    same_label = labels[:, None] == labels
    valid = same_label.sum(axis=1) > 1
    same_label, distances = same_label[valid][:, valid], abs(x[valid, None] - x[valid])
    k = np.minimum(3, same_label.sum(axis=1) - 1)
    n_closer = [
        (dist < np.sort(dist[mask])[rank]).sum()
        for dist, mask, rank in zip(distances, same_label, k)
    ]
    return max(
        0,
        mean_digamma([valid.sum()])
        + mean_digamma(k)
        - mean_digamma(same_label.sum(axis=1))
        - mean_digamma(n_closer),
    )


def isolation_scores(training: np.ndarray, points: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(7)
    sample_size = min(256, len(training))
    path_lengths = np.zeros(len(points))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            if op(sample[:, feature], split).any():
                split_node(
                    sample[op(sample[:, feature], split)],
                    indices[op(points[indices, feature], split)],
                    depth + 1,
                )

    for _ in range(100):
        split_node(
            rng.choice(training, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / 100 / average_path_length(sample_size))


def dbscan(
    ids: np.ndarray, points: np.ndarray, radius: float, min_points: int
) -> list[dict]:
    neighbours = [
        np.flatnonzero(((points - point) ** 2).sum(axis=1) <= radius * radius)
        for point in points
    ]
    is_core = np.array([len(indices) >= min_points for indices in neighbours])
    cluster_ids = {}
    for seed in np.argsort(ids):
        stack = [seed] if is_core[seed] and seed not in cluster_ids else []
        while stack:
            unvisited = [
                i
                for i in neighbours[stack.pop()]
                if is_core[i] and i not in cluster_ids
            ]
            cluster_ids |= dict.fromkeys(unvisited, ids[seed])
            stack += unvisited
    adjacent_clusters = [
        [cluster_ids[i] for i in indices if is_core[i]] for indices in neighbours
    ]
    roles = np.select(
        [is_core, [bool(clusters) for clusters in adjacent_clusters]],
        ["core", "border"],
        "noise",
    )
    return [
        {"id": point_id, "role": role, "cluster_id": min(clusters, default=-1)}
        for point_id, role, clusters in zip(ids, roles, adjacent_clusters)
    ]
