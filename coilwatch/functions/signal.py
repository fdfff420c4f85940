"""A single Arrow UDF for array-to-array signal transforms that have no built-in Spark expression.

Features are computed from its output with Spark aggregates.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate number of samples per output batch. Arrow batches are sized by row count, regardless of signal length.
SLICE_SAMPLES = 1 << 16

# Outputs that `compute_transforms` can derive from a signal and its Fourier transform.
FOURIER_PARTS = {
    # Unscaled magnitudes from bin 0 up to, but excluding, the Nyquist bin.
    "magnitude": lambda x, spectrum: np.abs(spectrum[: len(x) // 2]),
    # Cumulative fraction of total power at each of those bins; 1 for a zero-power signal.
    "power_share": lambda x, spectrum: _cumulative_shares(
        np.abs(spectrum[: len(x) // 2]) ** 2
    ),
    # Magnitude of the analytic signal, whose imaginary part is the Hilbert transform of the signal.
    "envelope": lambda x, spectrum: np.hypot(x, np.fft.irfft(-1j * spectrum, len(x))),
}


def compute_transforms(
    signal_col: str, parts: Sequence[str], trailing_samples: int | None = None
) -> Column:
    """Return a struct of the requested FOURIER_PARTS, plus `trailing_std` over a window of `trailing_samples` if set.

    Signals are transformed individually because rounding in a batched FFT depends on the other signals in the batch.
    """
    fields = [*parts, *([] if trailing_samples is None else ["trailing_std"])]
    valid_mask = np.tri(trailing_samples or 0)[:, ::-1]

    def transform_signal(x: np.ndarray) -> list[np.ndarray]:
        spectrum = np.fft.rfft(x)
        return [
            (
                FOURIER_PARTS[name](x, spectrum)
                if name in parts
                else _trailing_std(x, valid_mask)
            )
            for name in fields
        ]

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for signals in chain.from_iterable(map(_iter_slices, batches)):
            field_arrays = [
                pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, arrays)], dtype=np.int32),
                    np.concatenate(arrays),
                )
                for arrays in zip(*map(transform_signal, signals))
            ]
            yield pa.StructArray.from_arrays(field_arrays, fields)

    return F.arrow_udf(
        transform_batches, ", ".join(f"{field} ARRAY<DOUBLE>" for field in fields)
    )(signal_col)


def _trailing_std(x: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Compute the rolling sample standard deviation over the window ending at each value except the first.

    `valid_mask` marks the non-padding positions in the initial windows. A Spark window would have to shuffle and sort
    every sample. Deviations are relative to each window's last value, so a constant window gives exactly 0.
    """
    window_size = len(valid_mask)
    deltas = (
        sliding_window_view(np.append(np.zeros(window_size - 1), x), window_size)
        - x[:, None]
    )
    deltas[:window_size] *= valid_mask[: len(x)]
    sum_deltas = np.einsum("ij->i", deltas[1:])
    sum_squares = np.einsum("ij,ij->i", deltas[1:], deltas[1:])
    counts = np.minimum(np.arange(2, len(x) + 1), window_size)
    return np.sqrt(
        np.maximum(sum_squares - sum_deltas * sum_deltas / counts, 0) / (counts - 1)
    )


def _cumulative_shares(values: np.ndarray) -> np.ndarray:
    cumulative = np.cumsum(values)
    return (
        cumulative / cumulative[-1] if cumulative[-1] > 0 else np.ones_like(cumulative)
    )


def _iter_slices(signals: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield signals in chunks of about SLICE_SAMPLES samples, copying them so the Arrow batch can be freed."""
    samples = signals.flatten().to_numpy()
    chunk = []
    chunk_start = 0
    for start, end in pairwise([0, *np.cumsum(signals.value_lengths().to_numpy())]):
        chunk.append(samples[start:end].copy())
        if end - chunk_start >= SLICE_SAMPLES:
            yield chunk
            chunk, chunk_start = [], end
    if chunk:
        yield chunk
