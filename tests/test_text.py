"""Test the text functions against thousands of generated, mostly malformed inputs."""

import csv
import io
import json
import random
from itertools import pairwise

from coilwatch.functions import text
from coilwatch.operators.frames import create_local_df
from coilwatch.sources.captures import validate_captures
from tests import brute_force
from tests.compare import rows


def make_text_table(spark, texts: list[str]):
    return create_local_df(spark, [(content,) for content in texts], "content STRING")


def evaluate_expr(spark, texts: list[str], expression: str) -> list:
    return [
        row["result"]
        for row in rows(
            make_text_table(spark, texts).selectExpr(f"{expression} AS result")
        )
    ]


def generate_random_strings(
    tokens: list[str], count: int, max_tokens: int
) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_number_parsing_matches_reference(spark):
    texts = generate_random_strings(
        [*"0179..eE+- \t\n,df_x٣", "NaN", "inf", "400"], 4000, 5
    )
    assert evaluate_expr(spark, texts, text.number("content")) == list(
        map(brute_force.number, texts)
    )


def test_line_splitting_matches_reference(spark):
    texts = generate_random_strings([*"aü  \t\r\n\n\x0b\u2028\ufeff", "\r\n"], 2000, 8)
    assert evaluate_expr(spark, texts, text.lines("content")) == list(
        map(brute_force.lines, texts)
    )


def test_split_csv_line_round_trips_csv_writer_output(spark):
    def to_csv_line(fields: list[str], quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    records = [
        content.split("|")
        for content in generate_random_strings([*'a再 ,"\\||'], 1000, 9)
    ]
    texts = [
        to_csv_line(fields, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for fields in records
    ]
    assert evaluate_expr(spark, texts, text.split_csv_line("content")) == 2 * records


def test_title_case_matches_str_title(spark):
    texts = generate_random_strings([*"aBüÖ2_-' "], 1000, 8)
    assert evaluate_expr(spark, texts, text.title_case("content")) == [
        content.title() for content in texts
    ]


def test_parse_json_strict_requires_exactly_one_value(spark):
    def parse_int_array(content: str) -> list | None:
        try:
            value = json.loads(content)
        except ValueError:
            return None
        return (
            value
            if isinstance(value, list) and all(isinstance(item, int) for item in value)
            else None
        )

    texts = [
        prefix + suffix
        for prefix in ("", "[1]", "[")
        for suffix in generate_random_strings([*"[]{}, 1", '"x":', '"value":'], 1500, 5)
    ]
    assert evaluate_expr(
        spark, texts, text.parse_json_strict("content", "ARRAY<INT>")
    ) == list(map(parse_int_array, texts))


def test_timestamp_parsing_matches_reference(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2023-13-01",
        "2023-00-10",
        "23-01-01",
        "2023-1-1",
        "1582-10-10",
        "+2023-01-01",
    ]
    time_suffixes = [
        "",
        " ",
        " 23:59:59",
        " 23:59:60",
        " 24:00:00",
        " 1:02:03",
        "T01:02:03",
        " 01:02:03.5",
        " 01:02:03Z",
    ]
    texts = [date + suffix for date in dates for suffix in time_suffixes]
    expected = [
        brute_force.parse_timestamp(content, "%Y-%m-%d %H:%M:%S", "%Y-%m-%d")
        for content in texts
    ]
    assert (
        evaluate_expr(spark, texts, text.timestamp("content", allow_date=True))
        == expected
    )


def test_capture_verdicts_and_samples_match_reference(spark):
    sample_lines = [
        *6 * ["0.1,1.5,-2.0,3.0\n", "0.2,-0.0,0.0,1.0\n"],
        "-0.0,1,1,1\n",
        "0,2e0, .5,+1.\r\n",
        "1.0,2.0,3.0,4.0",
    ]
    texts = generate_random_strings([*sample_lines, *"\n ,-\r\ufeff", "e999"], 3000, 4)
    for content, actual in zip(
        texts, rows(validate_captures(make_text_table(spark, texts))), strict=True
    ):
        samples = [
            list(map(brute_force.number, line.split(",")))
            for line in brute_force.lines(content)
        ]
        if not samples or any(len(sample) != 4 for sample in samples):
            expected_verdict = "columns" if samples else "empty"
        elif any(None in sample for sample in samples):
            expected_verdict = "missing"
        else:
            expected_verdict = (
                "ok"
                if all(prev[0] <= curr[0] for prev, curr in pairwise(samples))
                else "time_order"
            )
            assert (
                list(
                    map(list, zip(*(actual[name] for name in ("time", "a", "b", "c"))))
                )
                == samples
            )
        assert (actual["verdict"], actual["samples"]) == (
            expected_verdict,
            len(samples),
        ), repr(content)
