"""Synthetic step logs for the tests. No student, problem or corrupted line comes from real data."""

import random
from datetime import datetime, timedelta
from math import exp, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from firsttry.operators.reshape import create_small_df
from firsttry.schema import STEP_COLUMNS, STEP_FIELDS, STEP_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
STEP_ARROW_SCHEMA = pa.schema(
    (field.name, ARROW_TYPES[field.type]) for field in STEP_FIELDS
)
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("delivery_id", pa.int64()),
        ("received_at", pa.timestamp("us")),
        *STEP_ARROW_SCHEMA,
    ]
)
LINE_ARROW_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
)
SCHEMAS = {
    "train_steps": STEP_ARROW_SCHEMA,
    "test_steps": STEP_ARROW_SCHEMA,
    "step_feed": FEED_ARROW_SCHEMA,
    "train_lines": LINE_ARROW_SCHEMA,
    "test_lines": LINE_ARROW_SCHEMA,
}
HEADER = "\t".join(field.header for field in STEP_FIELDS)

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "NA",
    "null",
    "007",
    'say "hi"',
    "a\\b",
    "x" * 3000,
]
# Composed and decomposed accents, and two characters that sort in the opposite order in UTF-16.
EDGE_CASE_NAMES += ["á", "á", "ｘ", "\U0001d465"]
EDGE_CASE_HIERARCHIES = [
    None,
    "",
    "U",
    "U,",
    ",S",
    "U,S",
    "U, S",
    "U, S, more",
    "V, S",
    "V, T",
]
EDGE_CASE_SKILLS = [
    None,
    "",
    "k",
    "k~~k",
    "k~~j",
    "j~~k",
    "k~~",
    "~~",
    "k~~~j",
    "k~~j~~ i",
]
EDGE_CASE_OPPORTUNITIES = [
    None,
    "",
    "1",
    "2",
    "0",
    "007",
    "1~~2",
    "3~~1",
    "1~~2~~3",
    "2.5",
    " 4 ~~+1e1",
]
EDGE_CASE_OPPORTUNITIES += [
    "?",
    "3+1",
    "1~~",
    "NaN",
    "1d",
    "٣",
    "1\n",
    "12345678901",
    "-.5~~5.",
]
EDGE_CASE_DURATIONS = [
    None,
    nan,
    -0.0,
    0.0,
    1.5,
    20.0,
    29.0,
    57.0,
    99.999,
    100.0,
    200.0,
    -700.0,
    9000.0,
]
EDGE_CASE_COUNTS = [None, 0, 1, 1, 2, 3, 10, 22, 23, -1, 600, 2**31 - 1]
# The last timestamp does not exist in time zones that start daylight saving on that night.
EDGE_CASE_TIMES = [
    None,
    datetime(2023, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30),
]
EDGE_CASE_FIELDS = [
    "",
    "NaN",
    "two",
    "12,5",
    "1.0",
    "1.5",
    "-3",
    "+3",
    " 3",
    "1e3",
    '"7"',
    '"',
    '""',
]
EDGE_CASE_FIELDS += [
    "2147483648",
    "9223372036854775808",
    "2024-02-30 10:00:00",
    "2024-02-29 10:00:00",
]
EDGE_CASE_FIELDS += [
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01",
    "Row",
]


def make_step(row_id: int, **values) -> dict:
    """Build a step row with the given values and nulls in all other columns."""
    return {**dict.fromkeys(STEP_COLUMNS), "row_id": row_id, **values}


def make_steps_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_small_df(
        spark, ([row[name] for name in STEP_COLUMNS] for row in rows), STEP_SCHEMA
    )


def make_delivery(delivery_id: int, row: dict) -> dict:
    received_at = datetime(2024, 5, 1) + timedelta(hours=delivery_id % 100)
    return {"delivery_id": delivery_id, "received_at": received_at, **row}


def raw_line(row: dict) -> str:
    """Serialise a step row as a raw TSV line."""
    fields = ("" if row[name] is None else str(row[name]) for name in STEP_COLUMNS)
    cleaned = (text.replace("\n", "").replace("nan", "NaN") for text in fields)
    return "\t".join(
        '"' + text.replace('"', '""') + '"' if '"' in text else text for text in cleaned
    )


def write_raw_file(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *lines, ""]), encoding="utf-8")
    return str(path.parent)


def write_parquet(
    path: Path, rows: list[dict], schema: pa.Schema = STEP_ARROW_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def generate_learnable_steps(n_rows: int, seed: int) -> list[dict]:
    """Generate steps whose labels depend on student ability and step difficulty."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(1, n_rows + 1):
        student = rng.randrange(8)
        problem = rng.randrange(6)
        step = rng.randrange(8)
        log_odds = 0.8 + 0.6 * (student * 3 % 8 - 3.5) - 0.8 * (step * 5 % 8 - 3.5)
        row = make_step(
            row_id,
            student_id=f"student {student}",
            problem_hierarchy=f"Unit {problem // 3}, Section {problem // 2}",
            problem_name=f"problem {problem}",
            problem_view=rng.randint(1, 3),
            step_name=f'step "{step}"',
            cfa=int(rng.random() < 1 / (1 + exp(-log_odds))),
            kc=f"skill {step % 3}",
            opportunity=str(rng.randint(1, 20)),
        )
        rows.append(row)
    return rows


def make_edge_case_step(row_id: int, rng: random.Random) -> dict:
    """Build a step with edge-case values. About a third of steps share a hot student and problem key."""
    choice = rng.choice
    is_hot_key = rng.random() < 1 / 3
    start_time = choice(EDGE_CASE_TIMES)
    return make_step(
        row_id,
        student_id="guest" if is_hot_key else choice(EDGE_CASE_NAMES),
        problem_hierarchy=choice(EDGE_CASE_HIERARCHIES),
        problem_name="warm-up" if is_hot_key else choice(EDGE_CASE_NAMES),
        step_name=choice([*EDGE_CASE_NAMES, f"rare {rng.randrange(40)}"]),
        step_start_time=start_time,
        first_transaction_time=choice(EDGE_CASE_TIMES),
        correct_transaction_time=choice(EDGE_CASE_TIMES),
        step_end_time=start_time
        and start_time + timedelta(seconds=choice([0.5, 1, 2.5, 21, 3600])),
        step_duration=choice(EDGE_CASE_DURATIONS),
        correct_step_duration=choice(
            [choice(EDGE_CASE_DURATIONS), round(rng.uniform(0, 30), 3)]
        ),
        error_step_duration=choice(EDGE_CASE_DURATIONS),
        cfa=choice([None, 0, 0, 1, 1, 1, 1, 2]),
        kc=choice(EDGE_CASE_SKILLS),
        opportunity=choice(EDGE_CASE_OPPORTUNITIES),
        **{
            name: choice(EDGE_CASE_COUNTS)
            for name in ("problem_view", "incorrects", "hints", "corrects")
        },
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build all five tables with duplicates, re-logged rows, corrections, redeliveries and corrupted lines."""
    rng = random.Random(seed)
    row_ids = [-5, 0, 2**40, 2**63 - 1, *rng.sample(range(1, 5000), 400)]
    train = [make_edge_case_step(row_id, rng) for row_id in row_ids]
    train += [row | {"row_id": 6000 + index} for index, row in enumerate(train[:20])]
    train += [train[7]] * 60 + train[:15]
    test = [make_edge_case_step(row_id, rng) for row_id in row_ids[:80]]
    test += [row | {"row_id": 6000 + index} for index, row in enumerate(test[:3])]
    test.append(
        make_step(
            7000, student_id="new", problem_hierarchy="W, X", problem_view=1, kc="new"
        )
    )

    delivered_ids = [*row_ids[:40], *range(8000, 8100)]
    delivered = [
        make_edge_case_step(rng.choice(delivered_ids), rng) for _ in range(200)
    ]
    delivered += [
        make_step(9000 + i, student_id=f"late {i % 4}", step_name=str(i))
        for i in range(9)
    ]
    delivered += delivered[:30] + [delivered[0]] * 50 + train[50:55]
    rng.shuffle(delivered)
    feed = [make_delivery(3 * index - 10, row) for index, row in enumerate(delivered)]

    tables = {"train_steps": train, "test_steps": test, "step_feed": feed}
    for name, rows in (("train_lines", train), ("test_lines", test)):
        corrupted_lines = [_corrupt_line(raw_line(row), rng) for row in rows]
        lines = [HEADER, "", "Row", "\t", *corrupted_lines, HEADER]
        tables[name] = [
            {"line_id": index, "file_name": f"part {index // 150}.tsv", "line": line}
            for index, line in enumerate(lines)
        ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _corrupt_line(line: str, rng: random.Random) -> str:
    fields = line.split("\t")
    draw = rng.random()
    if draw < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
    elif draw < 0.55:
        fields = (fields * 2)[: rng.choice([1, 18, 20])]
    return "\t".join(fields)
