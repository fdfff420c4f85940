"""Parse and validate three-phase current captures: headerless CSV with time, phase a, phase b and phase c.

Each capture stays in one row with an array per channel, which preserves sample order without a sort or shuffle.
"""

from pyspark.sql import DataFrame

from coilwatch.functions import text
from coilwatch.functions.numeric import is_finite
from coilwatch.operators.frames import with_columns, with_columns_no_inline

CHANNELS = ("time", "a", "b", "c")

NOMINAL_SAMPLES = 726
LENGTH_TOLERANCE = 10
# Fewer samples yield fewer than two spectral bins, which leaves the frequency resolution undefined.
MIN_FEATURE_SAMPLES = 4

HAS_FEATURES = f"verdict = 'ok' AND samples >= {MIN_FEATURE_SAMPLES}"

_SAMPLE_PATTERN = ",".join([text.NUMBER_PATTERN] * len(CHANNELS))
_CAPTURE_PATTERN = rf"\uFEFF?+(?:(?:{_SAMPLE_PATTERN}| *+)(?:\r?+\n|\z))*+"
# Fast path for typical recorder output: plain decimals, no padding, no blank lines.
_PLAIN_CAPTURE_PATTERN = (
    "(?:" + ",".join([r"-?+\d++\.\d++"] * len(CHANNELS)) + r"(?:\n|\z))++"
)


def parse_captures(df: DataFrame, column: str = "content") -> DataFrame:
    """Replace a text column with the four parsed channel arrays, a `samples` count and a `defect` code.

    `defect` is the first that applies of 'empty', 'columns' (a line without exactly four fields) and 'missing' (a field
    that is not a finite number). If it is set, the arrays are null. A regex validates the whole text at once, and only
    the few captures that fail are checked line by line.
    """
    fields = rf"""CASE
        WHEN {text.full_match(column, _PLAIN_CAPTURE_PATTERN)} THEN split(replace({column}, '\n', ','), ',')
        WHEN {text.full_match(column, _CAPTURE_PATTERN)} THEN regexp_extract_all({column}, '[0-9.eE+-]+', 0) END"""
    # A trailing newline leaves one null after the last sample, which the expressions below ignore.
    df = with_columns_no_inline(df, numbers=f"try_cast({fields} AS ARRAY<DOUBLE>)")

    num_channels = len(CHANNELS)
    is_valid = (
        f"{is_finite('array_min(numbers)')} AND {is_finite('array_max(numbers)')}"
    )
    df = with_columns_no_inline(
        df, doubtful=f"IF({is_valid}, NULL, coalesce({text.lines(column)}, array()))"
    )
    defect = f"""CASE
        WHEN doubtful IS NULL THEN NULL
        WHEN size(doubtful) = 0 THEN 'empty'
        WHEN exists(doubtful, line -> size(split(line, ',')) != {num_channels}) THEN 'columns'
        ELSE 'missing' END"""
    channel_indices = (
        f"sequence({offset}, size(numbers) - {num_channels - offset}, {num_channels})"
        for offset in range(num_channels)
    )
    channels = {
        name: f"IF(doubtful IS NULL, transform({indices}, i -> numbers[i]), NULL)"
        for name, indices in zip(CHANNELS, channel_indices)
    }
    sample_count = f"bigint(IF(doubtful IS NULL, size(numbers) DIV {num_channels}, size(doubtful)))"
    return with_columns(df, samples=sample_count, defect=defect, **channels).drop(
        column, "numbers", "doubtful"
    )


def validate_captures(files: DataFrame) -> DataFrame:
    """Parse capture files and add a `verdict`: the defect code, 'time_order' if time ever decreases, or 'ok'."""
    verdict = "coalesce(defect, IF(`time` = sort_array(`time`), 'ok', 'time_order'))"
    validated = with_columns_no_inline(parse_captures(files), verdict=verdict).drop(
        "defect"
    )
    return with_columns(
        validated,
        length_warning=f"abs(samples - {NOMINAL_SAMPLES}) > {LENGTH_TOLERANCE}",
    )


def get_usable_captures(files: DataFrame) -> DataFrame:
    """Return the valid captures that have enough samples for feature extraction."""
    return validate_captures(files).where(HAS_FEATURES)


def sample_rows(captures: DataFrame, key: str) -> DataFrame:
    """Explode captures into one row per sample, with its 1-based `position` in the capture."""
    samples = captures.selectExpr(
        key, "posexplode(arrays_zip(`time`, a, b, c)) AS (place, sample)"
    )
    phases = (f"sample.{phase} AS phase_{phase}" for phase in CHANNELS[1:])
    return samples.selectExpr(
        key, "place + 1 AS position", "sample.time AS `time`", *phases
    )
