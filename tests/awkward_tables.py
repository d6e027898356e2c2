"""Small input tables full of ties, nulls, look-alike keys and damaged text. Everything here is made up."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from usage_ledger.schemas import COST_PAYLOAD, EVENT
from usage_ledger.sources.inputs import INPUT_SCHEMAS

# The last two sort one way by code point and the other way in UTF-16.
ACCOUNT_IDS = ["a", "a ", "A", "", 'o\'hara \\ "q"', "～", "\U0001f4b8"]
SERVICES = ["EC2", "S3", "s3", "100% {off}, $1", "line\nfeed", None]
COSTS = [
    0.0,
    -0.0,
    0.004,
    0.005,
    1.005,
    2.675,
    8.0,
    8.5,
    10.0,
    15.0,
    20.0,
    99.99,
    1234567.89,
    math.nan,
    math.inf,
    None,
]
DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 2),
    date(2024, 1, 3),
    *[date(2024, 2, 28) + timedelta(days=offset) for offset in range(6)],
    *[date(2024, 3, 21) + timedelta(days=offset) for offset in (0, 1, 2, 3, 4, 9, 10)],
]
NON_OBJECT_PAYLOADS = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[1]",
    '[{"cost": 1}]',
    '{"a": 1',
    '{"cost": 1} x',
    "{}{}",
    "{'a': 1}",
]
INVALID_FIELD_VALUES = [
    None,
    7,
    "7",
    True,
    [1],
    {"cost": 1},
    "",
    "2024-02-30",
    "2024-3-1",
    "NaN",
]
MALFORMED_CSV_LINES = [
    "",
    " ",
    ",,,,,",
    '"","","","","",""',
    ",".join(EVENT.names),
    ",".join(f'"{name}"' for name in EVENT.names),
    "x1,2024-03-01,a,EC2,1.5",
    "x1,2024-03-01,a,EC2,1.5,2024-03-02,",
    'x2,2024-03-01,a"b,EC2,1.5,2024-03-02',
    'x2,2024-03-01,"a"b,EC2,1.5,2024-03-02',
    'x2,2024-03-01,"a,EC2,1.5,2024-03-02',
    'x2,2024-03-01, "a",EC2,1.5,2024-03-02',
    'x3,2024-03-01,"""","a\\",1.005,2024-03-02',
    "#x4,2024-03-01, a ,\tEC2,-0.005,",
    "x5,2024-02-30,a,EC2,oops,2024-03-02",
    "x5,2024-3-1,a,EC2,1,2024-03-02",
    "x5,2024-03-01,a,EC2,1,2024-03-02 ",
    *[
        f"x6,2024-03-01,a,EC2,{cost},2024-03-02"
        for cost in ("1e3", "+1", "1.", ".5", " 1", "NaN", "٣", "007")
    ],
]


def _generate_events(rng, count, days):
    def event():
        used = rng.choice([*days, None])
        ingested = (
            None
            if rng.random() < 0.05
            else (used or days[0]) + timedelta(days=rng.choice([-1, 1, 1, 1, 2, 40]))
        )
        return (
            None if rng.random() < 0.03 else rng.choice(["", *map(str, range(500))]),
            used,
            None if rng.random() < 0.005 else rng.choice(ACCOUNT_IDS),
            rng.choice(SERVICES),
            (
                -rng.choice([1.005, 10.0, 500.0])
                if rng.random() < 0.02
                else rng.choice(COSTS)
            ),
            ingested,
        )

    rows = [event() for _ in range(count)]
    # Versions that tie on everything but the account or the service, and exact repeats.
    rows += [
        (*row[:2], rng.choice(ACCOUNT_IDS), rng.choice(SERVICES), *row[4:])
        for row in rng.sample(rows, count // 5)
    ]
    return rows + rng.sample(rows, count // 10)


def _assign_files_and_line_numbers(rng, file_names, lines):
    rng.shuffle(lines)
    return [
        (rng.choice(file_names), number, line) for number, line in enumerate(lines, 1)
    ]


def _generate_billing_lines(rng):
    def field(value):
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.2
            else text
        )

    lines = [
        ",".join(map(field, event)) for event in _generate_events(rng, 80, DAYS[-4:])
    ]
    return _assign_files_and_line_numbers(
        rng,
        ["one.csv", "_two =%20:*.csv", "sub/three.csv", "007"],
        lines + MALFORMED_CSV_LINES,
    )


def _generate_fuzzed_json(rng, fields):
    if rng.random() < 0.1:
        return rng.choice(NON_OBJECT_PAYLOADS)
    spoiled = {
        name: (
            rng.choice(INVALID_FIELD_VALUES)
            if rng.random() < 0.05 or value in (math.nan, math.inf)
            else value
        )
        for name, value in rng.sample(list(fields.items()), len(fields))
        if rng.random() > 0.03
    }
    extras = (
        {"COST": 5, "tags": {"cost": 1, "query": "nested"}}
        if rng.random() < 0.2
        else {}
    )
    return json.dumps(spoiled | extras, default=str, ensure_ascii=rng.random() < 0.5)


def _generate_messages(rng):
    rows = []
    for offset, event in enumerate(
        _generate_events(rng, 400, [*DAYS[-3:], date(2024, 4, 1)])
    ):
        topic = rng.choice(
            ["cost-events", "cost-events", "billing-events", "billing-events", "other"]
        )
        named = (
            zip(EVENT.names, event)
            if topic == "billing-events"
            else zip(COST_PAYLOAD.names, event[2:])
        )
        # These days include a change of the clocks in many time zones.
        sent = datetime(2024, 3, 8) + timedelta(
            hours=rng.choice([0, 23.99, 24, 50.5, 72, 100, 130])
        )
        received = sent + timedelta(hours=rng.choice([-1, 0, 1, 24, 48]))
        payload = (
            None if rng.random() < 0.02 else _generate_fuzzed_json(rng, dict(named))
        )
        rows.append((topic, offset % 2, offset // 2, sent, received, payload))
    return rows + rng.sample(rows, 40)


def _generate_embedding(rng, themes):
    if rng.random() < 0.15:
        spoiled = [[flaw, *themes[0][1:]] for flaw in (None, math.nan, -math.inf)]
        return rng.choice(
            [None, [], [0.0] * 64, [0.0] * 64, [1.0] * 32, [1.0] * 65, *spoiled]
        )
    noise = rng.choice([0, 0.1, 0.15, 0.5])
    scale = rng.choice([1, 2, 2**-20, 1024])
    return [scale * (number + rng.gauss(0, noise)) for number in rng.choice(themes)]


def _chunks(rng, themes):
    dates = [
        "2023-06-01",
        "2023-06-02",
        "2023-07-01",
        "2023-11-30",
        "2023/06/01",
        "2023-02-29",
        "",
        None,
    ]
    amounts = ["8.0", "-1.5e3", "1E+2", "1.", "+1", "NaN", " 1", "", None]
    texts = [
        "",
        " ",
        "?!",
        "EC2 up",
        "ec2 UP",
        "S3 %s {x} $1",
        'a\n"b"\\\r\t',
        "Kİ café",
        *ACCOUNT_IDS[-2:],
    ]
    choices = [[*ACCOUNT_IDS[:4], None], SERVICES, dates, amounts, texts]
    return [
        (key, *map(rng.choice, choices), _generate_embedding(rng, themes))
        for key in rng.sample(range(-99, 999), 160)
    ]


def _generate_questions(rng, themes):
    texts = ["", "Why is EC2 up?", "why is ec2 up", " S3 {0} %d\n", "雲", "up " * 500]
    asked = [datetime(2024, 4, 1), datetime(2024, 4, 2), datetime(2024, 4, 3)]
    return [
        (key, rng.choice(asked), rng.choice(texts), _generate_embedding(rng, themes))
        for key in range(40)
    ]


def _generate_log_lines(rng):
    def line():
        stamp = f"2024-03-{rng.choice(['09', '10'])}T02:{rng.randrange(60):02}:00{rng.choice(['', '.5', '.123456'])}"
        if rng.random() < 0.08:
            stamp = rng.choice(
                [
                    f"{stamp}Z",
                    stamp.replace("T", " "),
                    "2024-03-10T24:00:00",
                    f"{stamp[:19]}.1234567",
                ]
            )
        data = {
            "query": rng.choice(["why", "why", "Why", "", 7]),
            "similarity_score": rng.choice([-1, 0.25, 1.0, 12.5, "0.5", None]),
            "latency_seconds": rng.choice([0, 0.125, rng.random(), True]),
            "detail": rng.choice(["timeout", "timeout ", "", 503]),
        }
        kind = rng.choice(
            [
                "retrieval",
                "retrieval",
                "generation",
                "generation",
                "Retrieval",
                "",
                "error",
            ]
        )
        return _generate_fuzzed_json(
            rng, {"timestamp": stamp, "event_type": kind, "data": data}
        )

    lines = [line() for _ in range(300)]
    return _assign_files_and_line_numbers(
        rng, ["first.jsonl", "second.jsonl"], lines + rng.sample(lines, 60)
    )


def write_edge_case_tables(folder, seed, most_rows=None):
    """Write all input tables into ``folder`` and return its path."""
    rng = random.Random(seed)
    themes = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(4)]

    def ownership():
        return (
            rng.choice(["Ops", "ops", None]),
            rng.choice(["kim", None]),
            rng.choice(["north", "south", "moon", None]),
        )

    tables = {
        "billing_events": _generate_events(rng, 700, DAYS),
        "late_events": _generate_events(
            rng, 60, [*DAYS[1::2], date(2024, 4, 1), date(2024, 4, 2)]
        ),
        "billing_lines": _generate_billing_lines(rng),
        "cost_messages": _generate_messages(rng),
        "dim_account": [
            (account, *ownership()) for account in [*ACCOUNT_IDS[1:], "never billed"]
        ],
        "account_updates": 2
        * [
            (
                rng.choice([*ACCOUNT_IDS[:5], "new"]),
                *ownership(),
                datetime(2024, 4, rng.choice([1, 2])),
                key,
            )
            for key in rng.sample(range(99), 15)
        ],
        "dim_service": [
            ("EC2", "compute", "spot"),
            ("S3", None, "reserved"),
            ("unused", "compute", None),
        ],
        "dim_region": [("north", "Arctic"), ("south", None)],
        "anomaly_chunks": _chunks(rng, themes),
        "cost_questions": _generate_questions(rng, themes),
        "request_log": _generate_log_lines(rng),
    }
    return write_tables(
        folder, **{name: rows[:most_rows] for name, rows in tables.items()}
    )


def write_tables(folder, **tables):
    """Write input tables from tuples of their leading columns, and the others empty. Returns the folder's path."""
    for name, declared in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(declared)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
