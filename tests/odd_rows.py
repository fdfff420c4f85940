"""Synthetic edge-case rows added to the supplied tables for testing. Much of the text is intentionally malformed."""

import json
import math
from datetime import datetime, timedelta

NAN, INF = math.nan, math.inf
START = datetime(2023, 3, 25, 12)
LATE = datetime(2023, 9, 1)
TRANSIENTS = "transient disturbances"
POWER = "internal faults/power transformer internal faults"
GASES = {
    "H2": 40,
    "CH4": -3,
    "C2H6": 1.5,
    "C2H4": 2,
    "C2H2": 0,
    "CO": 200,
    "CO2": 1e3,
    "oil_temp": 50,
    "load_pct": 60,
}
TELEMETRY_HEADER = "date,HUFL,HULL,MUFL,MULL,LUFL,LULL,OT"


def make_sine_samples(num_samples: int) -> list[list[float]]:
    """Generate unbalanced three-phase 50 Hz samples with a DC offset and a second harmonic."""

    def compute_current(index: int, phase: int) -> float:
        angle = math.tau * (index / 200 - phase / 3)
        return float(
            f"{(phase + 1) * math.sin(angle) + 0.2 * math.sin(2 * angle) + 0.1:.3f}"
        )

    return [
        [index / 10_000, *(compute_current(index, phase) for phase in range(3))]
        for index in range(num_samples)
    ]


def to_csv_text(rows: list[list[float]]) -> str:
    return "".join(",".join(map(str, row)) + "\n" for row in rows)


def _make_readings() -> list[tuple]:
    rows = []
    for step in range(60):
        read_at = START + timedelta(hours=step // 2)
        rows += [
            ("TXh900", read_at, 1.0, 0.5, 2.0, 0.5, 3.0, 0.5, 41.3),
            (
                "no station",
                None if step % 2 else read_at,
                step / 7,
                1.0,
                NAN,
                -9.0,
                step % 5,
                0.0,
                30.0 + step % 23,
            ),
            (
                "TXm0900",
                read_at,
                None,
                None,
                INF,
                None,
                -INF,
                None,
                35.5 if step == 30 else NAN,
            ),
        ]
    rows += [
        ("TXh901", START, 50.0, 0.0, 0.0, 0.0, 0.0, 0.0, ot)
        for ot in (35.0, 36.0, 40.0, 40.5, 50.0, 50.5, 120.0)
    ]
    rows.append(("only undated 7", None, 0.0, 0.0, -0.0, 0.0, 0.0, 0.0, None))
    return [(-1000 + index, *row) for index, row in enumerate(rows)]


# Suffixes that make valid JSON malformed but would go undetected if the text were just embedded in a larger document.
JSON_TAILS = (', "x": 1', ',"closed":true} junk', "}", "]", '],"x":[1')


def _make_requests() -> list[tuple]:
    samples_json = json.dumps(make_sine_samples(4))
    bodies = {
        "analyze": [
            json.dumps(
                {
                    "time_series": make_sine_samples(64),
                    "sampling_frequency": 400,
                    "return_features": True,
                }
            ),
            json.dumps(
                {
                    "time_series": [[1, 0, -0.0, 2]] * 5,
                    "sampling_frequency": None,
                    "return_features": "maybe",
                }
            ),
            *(
                json.dumps(
                    {"time_series": make_sine_samples(8), "sampling_frequency": invalid}
                )
                for invalid in (0, -5, 2.5, "100", True)
            ),
            *(
                json.dumps({"time_series": [*make_sine_samples(4), invalid]})
                for invalid in (None, [1, 2, 3])
            ),
            *(
                json.dumps({"time_series": [*make_sine_samples(4), [1, 2, 3, invalid]]})
                for invalid in (None, "4", NAN)
            ),
            f'{{"time_series": {samples_json}}} and more',
            f'[{{"time_series": {samples_json}}}]',
            f"{{'time_series': {samples_json}}}",
            json.dumps({"time_series": make_sine_samples(3)}),
        ],
        "features": [
            f'{{"file_data": {{"x": [[1]], "y": {samples_json}, "x": {json.dumps(make_sine_samples(9))}}}, "other": 1}}',
            f'{{"file_data": {{"x": "junk", "x": {samples_json}}}}}',
            f'\ufeff{{"file_data": {{"x": [[0,-0.00,1,1],[0,0.00,1,1],[0,-0.00,1,1],[0,0,1,1]]}}}}',
            f'{{"file_data": {{"x": {samples_json}, "y": []}}}}',
            json.dumps({"file_data": {"x": samples_json}}),
            '{"file_data": null}',
        ],
        "predict": [
            json.dumps({"records": [GASES, GASES | {"timestamp": 7, "note": [1]}]}),
            *(
                json.dumps({"records": [GASES, GASES | {"CO": invalid}]})
                for invalid in (None, "7", True, INF)
            ),
            json.dumps(
                {"records": [{name.lower(): value for name, value in GASES.items()}]}
            ),
            '{"records": [null]}',
            '{"records": []}',
        ],
        "upload": [
            to_csv_text(make_sine_samples(100)[::-1]),
            to_csv_text(make_sine_samples(100)[::-1]),
            to_csv_text(make_sine_samples(99)),
            "t,a,b,c\n" + to_csv_text(make_sine_samples(99)),
            "t,a,b,c\n",
            to_csv_text(make_sine_samples(100)) + "1,2\n",
        ],
    }
    for endpoint in ("analyze", "features", "predict"):
        bodies[endpoint] += [bodies[endpoint][0] + suffix for suffix in JSON_TAILS]
    requests = [
        (endpoint, body)
        for endpoint, payloads in bodies.items()
        for body in (*payloads, None, " \r\n")
    ]
    return 2 * [
        (-1 - index, START, endpoint, None, body)
        for index, (endpoint, body) in enumerate(requests)
    ]


def _one_hot(class_index: int) -> list[float]:
    return [float(index == class_index) for index in range(19)]


EDGE_CASE_ROWS = {
    "telemetry_readings": _make_readings(),
    "failure_labels": [
        *[(-1000, START, days) for days in (9.0, 4.0, 4.0, NAN)],
        (-1000, None, 1.0),
        (-1000, LATE, None),
        (-999, None, 12.0),
        (-998, START, INF),
        (-5, START, 3.0),
    ],
    "capture_files": [
        (
            f"{POWER}/Class1/edge of a bin.txt",
            START,
            to_csv_text(make_sine_samples(275)),
        ),
        (f"{POWER}/Class1/whole cycles.txt", LATE, to_csv_text(make_sine_samples(400))),
        (
            f"{POWER}/Class1/.txt",
            START,
            "\ufeff0, +1., .5 ,-0.00\r\n  \r\n0,2E0,0.5,0.00\n\n1e-4,2,.5,-0\n1,-3,0.5,0",
        ),
        (
            f"{POWER}/ferroresonance/flat tops.txt",
            LATE,
            to_csv_text([[0, x, 0, 7] for x in (0, 2, -2, 1, -3, 0, 5, 5)]),
        ),
        (
            f"{TRANSIENTS}/2nd TAP o'clock über/odd name.txt",
            START,
            to_csv_text(make_sine_samples(5)),
        ),
        (f"{TRANSIENTS}/tt/three lines.txt", START, to_csv_text(make_sine_samples(3))),
        (f"{TRANSIENTS}//no class.txt", START, to_csv_text(make_sine_samples(4))),
        (f"{TRANSIENTS}/tt/newline.txt\n", START, "\ufeff \n"),
        (
            "elsewhere/ISPAR Exciting INTERNAL FAULTS.dat",
            START,
            to_csv_text(make_sine_samples(4)[::-1]),
        ),
        *(
            (
                f"{POWER}/ww/bad {index}.txt",
                LATE,
                to_csv_text(make_sine_samples(4)) + line,
            )
            for index, line in enumerate(
                [
                    "\t",
                    *(
                        f"1,2,3,{invalid}"
                        for invalid in (
                            "1e999",
                            "1d",
                            "0x1p1",
                            "4\r",
                            "٤",
                            "\t4",
                            "4,",
                            ".",
                        )
                    ),
                ]
            )
        ),
    ],
    "service_requests": _make_requests(),
    "telemetry_files": [
        (
            "odd/TXh07.csv",
            f'\ufeff\n{TELEMETRY_HEADER},OT\n2023-03-26 02:30:00,"1,5", 2 ,"3",NaN,1e999,,7,8\n  \n'
            "2023-02-29 00:00:00,1\n2023-1-01 00:00:00\n2023-01-01T00:00:00\n2023-01-01 24:00:00\n2023-01-01\n",
        ),
        ("TXm3.csv", f"{TELEMETRY_HEADER}\n2023-01-01 00:00:00,1,2,3,4,5,6,7,8,9"),
        ("odd/xTXm3.csv", f"{TELEMETRY_HEADER}\n2023-01-01 00:00:00,1,2,3,4,5,6,7"),
        (
            "odd/TXm3.csv",
            f"{TELEMETRY_HEADER.lower()}\n2023-01-01 00:00:00,1,2,3,4,5,6,7",
        ),
    ],
    "gas_files": [
        ("tie.csv", "label,HYDROGEN,h2,Oil_Temp\nPD,5,6,7\n"),
        (
            "formulas win.csv",
            'Timestamp,label,hydrogen,"C2H2",C2H2\n" a, ""b"" ", PD ,1,35,101\n,\n"",,,100\n',
        ),
        ("leftmost.csv", "\r\nH2,hydrogen,methane,CH4\r\n1,2,-3,4,5\r\n<1\r\n"),
        ("too large.csv", "H2,CO\n1e999,-1e999\n"),
        ("nothing known.csv", "x\n1\n1\n"),
    ],
    "gas_records": [
        *(
            (
                -1 - i,
                None,
                0.0,
                1.0,
                NAN,
                INF,
                value,
                None,
                -2.0,
                None,
                None,
                " PD",
                "odd.csv",
            )
            for i, value in enumerate([0.0, 35.0, 35.1, 100.0, 101.0, -1.0, INF, NAN])
        ),
        (
            -20,
            "never",
            1.0,
            2.0,
            3.0,
            4.0,
            5.0,
            6.0,
            7.0,
            8.0,
            9.0,
            "unlabelled",
            "tie.csv",
        ),
    ],
    "custom_specs": [
        (
            *(
                "odd",
                "custom",
                ["a.b `c`"],
                ["t", "t", "gone"],
                "at",
                None,
                "Made up for the tests",
            ),
            [
                {"feature": "m", "kind": "statistical", "source_column": "t"},
                {"feature": "m", "kind": "statistical", "source_column": "a.b `c`"},
                {"feature": "nowhere", "kind": "statistical", "source_column": "gone"},
                {"feature": "unnamed", "kind": "statistical", "source_column": None},
                *2 * [{"feature": "when", "kind": "temporal", "source_column": None}],
            ],
        ),
        ("bare", "custom", [], [], None, None, "Made up for the tests", []),
    ],
    "custom_files": [
        (
            "odd/1.Csv",
            "odd",
            'a.b `c`,at,t,t\n1,2023-03-26 02:30:00,x,y\n"1,250",2023-02-30, \n 4 ,2024-02-29\n,7,1\n',
        ),
        (
            "odd/2.json",
            "odd",
            '{"a.b `c`": {"10": 1, "9": "2", "2": 5.5}, "t": {"9":true, "2":"", "2":null, "10":1}}',
        ),
        (
            "odd/3.json",
            "odd",
            '\ufeff [{"a.b `c`": 1, "a.b `c`": 2e0}, {"a.b `c`": 12345678901234567890, "x": "y"}]',
        ),
        ("odd/4.csv", "odd", "a.b `c`,at\n"),
        ("odd/5.csv", "odd", "a.b `c`,rare\n1,\n2,\n3,x\n"),
        ("odd/6.tsv", "odd", 'a.b `c`\tt\n1\tsay "a, b"\n3\t\n5\tlast, "one"\n'),
        ("odd/7.csv", "Odd", "a\n1\n"),
        ("odd/8.csv", "bare", " \n"),
        *(
            (f"odd/shape {index}.json", "bare", content)
            for index, content in enumerate(
                [
                    "[]",
                    "{}",
                    "[{}]",
                    '{"a": {}}',
                    "",
                    "7",
                    "null",
                    "[1]",
                    "[null]",
                    '[{"a": [1]}]',
                    '{"a": [1]}',
                ]
                + [
                    '{"a": null}',
                    '{"a": {"x": 1}}',
                    '{"a": {"0": {}}}',
                    "[] []",
                    '[{"a": NaN}]',
                ]
                + [
                    '{"a":{"0":1}}, "b":{"0":2}',
                    *('[{"a": 1}]' + suffix for suffix in JSON_TAILS),
                ]
            )
        ),
    ],
    "fault_scores": [
        *2 * [(-1, "Odd", 3, _one_hot(4))],
        (-1, "odd", 3, _one_hot(3)),
        (-2, "odd", 19, _one_hot(0)),
        (-2, "Odd", 1, [NAN, *_one_hot(0)[1:]]),
        (-3, "odd", 1, [None, *_one_hot(1)[1:]]),
        (-4, "odd", 1, [0.5, 0.5]),
    ],
    "maintenance_scores": [
        *2 * [(-1, "only positive", 1, 1, 0.0, 0.5, 0, 273.75, 0.25)],
        (-2, "only positive", 1, 1, 0.0, 1.0, 3, -900.0, 0.25),
        (-1, "only negative", 0, 0, 5.0, 0.0, 4, INF, NAN),
        (-2, "only negative", 0, 0, 5.0, -0.0, 2, 73.0, -INF),
        (-3, "only negative", 2, 0, None, INF, 1, 1.0, None),
    ],
}
