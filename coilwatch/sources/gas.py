"""Read dissolved-gas lab files and map their lab-specific headers to a canonical schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from coilwatch.functions import text
from coilwatch.functions.literals import string, string_array
from coilwatch.operators.frames import with_columns
from coilwatch.operators.gas import MEASURE_HEADERS, MEASURES
from coilwatch.sources import csv_files

CANONICAL_HEADERS = ("timestamp", *MEASURE_HEADERS, "fault_label")

# The two header styles, each mapping lowercase aliases to canonical headers.
WORD_ALIASES = {
    "hydrogen": "H2",
    "methane": "CH4",
    "ethane": "C2H6",
    "ethylene": "C2H4",
    "acetylene": "C2H2",
    "carbon_monoxide": "CO",
    "carbon_dioxide": "CO2",
    "time": "timestamp",
    "fault": "fault_label",
}
FORMULA_ALIASES = {"timestamp": "timestamp", "label": "fault_label"}

IS_LAB_FILE = "endswith(file_name, '.csv')"


def canonical_records(files: DataFrame, lenient: bool = False) -> DataFrame:
    """Parse all *.csv files into the canonical schema, adding `source` (the file name) and `row_no`.

    Each file uses the header style with more matches, preferring `WORD_ALIASES` on a tie. With `lenient`, both styles
    apply at once and all headers match regardless of case and padding. Also supports streaming DataFrames.
    """
    if lenient:
        aliases = (
            {name.lower(): name for name in CANONICAL_HEADERS}
            | WORD_ALIASES
            | FORMULA_ALIASES
        )
        header = _rename_headers_expr("transform(header, h -> trim(h))", aliases)
    else:
        word_header = _rename_headers_expr("header", WORD_ALIASES)
        formula_header = _rename_headers_expr("header", FORMULA_ALIASES)
        header = f"IF({_alias_match_count_expr(WORD_ALIASES)} >= {_alias_match_count_expr(FORMULA_ALIASES)}, {word_header}, {formula_header})"
    renamed = with_columns(
        csv_files.with_header(files.where(IS_LAB_FILE)), header=header
    )
    rows = _parse_measures(
        csv_files.data_rows(renamed, ["file_name"], CANONICAL_HEADERS)
    )
    return rows.selectExpr(
        "`timestamp`", *MEASURES, "fault_label", "file_name AS source", "row_no"
    )


def read_canonical_measures(files: DataFrame) -> DataFrame:
    """Read the nine measures from every row of every file, matching the canonical headers exactly."""
    return _parse_measures(
        csv_files.data_rows(
            csv_files.with_header(files), ["file_name"], MEASURE_HEADERS
        )
    )


def _parse_measures(df: DataFrame) -> DataFrame:
    return with_columns(df, **{measure: text.number(measure) for measure in MEASURES})


def _alias_match_count_expr(aliases: Mapping[str, str]) -> str:
    return f"size(array_intersect({string_array(aliases)}, transform(header, h -> lower(h))))"


def _rename_headers_expr(header: str, aliases: Mapping[str, str]) -> str:
    cases = " ".join(
        f"WHEN {string(alias)} THEN {string(name)}" for alias, name in aliases.items()
    )
    return f"transform({header}, h -> CASE lower(h) {cases} ELSE h END)"
