"""Small versions of the laboratory tables for tests. All rows are synthetic."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cellarscope.schema import FIELDS, MEASUREMENTS
from cellarscope.sources.catalog import SCHEMAS

NAN, INF = float("nan"), float("inf")
FEATURE_MEANS = np.array([7, 0.3, 0.3, 6, 0.04, 34, 130, 0.993, 3.2, 0.5, 11])
FEATURE_STDDEVS = np.array([0.8, 0.1, 0.2, 2, 0.01, 12, 35, 0.003, 0.1, 0.1, 1.2])
HEADER = ";".join(f'"{name}"' for name in FIELDS)

_EDGE_CASE_GRADES = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    2.0,
    2.5,
    4.5,
    5.5,
    7.5,
    10.0,
    14.0,
    1e30,
    -3.0,
]
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write row tuples to Parquet using the schema of ``table_name``."""
    columns = [
        column.split() for column in SCHEMAS[table_name].replace("`", "").split(",")
    ]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _generate_edge_case_fields(random: np.random.Generator) -> list:
    """Generate one row's measurements and grade.

    About a third of rows have identical measurements. Others may contain zeros or invalid
    measurements, and any row may have an edge-case grade.
    """
    grade = float(random.integers(3, 10))
    if random.random() < 0.15:
        grade = _EDGE_CASE_GRADES[random.integers(len(_EDGE_CASE_GRADES))]
    if random.random() < 0.33:
        return [*FEATURE_MEANS, grade]
    values = list(
        np.round(
            FEATURE_MEANS
            + FEATURE_STDDEVS * (random.normal(size=11) + random.choice([-1, 1])),
            3,
        )
    )
    if random.random() < 0.8:
        values[MEASUREMENTS.index("ph")] = 3.2
    if random.random() < 0.15:
        values[random.integers(11)] = [None, NAN, INF, -INF][random.integers(4)]
    if random.random() < 0.05:
        values[random.integers(1, 4)] = random.choice([0.0, -0.0])
    return [*values, grade]


def _generate_constant_fields(random: np.random.Generator) -> list:
    return [*FEATURE_MEANS, float(random.integers(3, 10))]


def _write_lab_dataset(
    folder: Path, rows: int, fields: Callable[[np.random.Generator], list]
) -> None:
    random = np.random.default_rng(7)

    def generate_winery_id() -> int | None:
        return [None, 1, 1, 1, 2, 3, int(random.integers(4, 60))][random.integers(7)]

    def generate_timestamp() -> datetime:
        return datetime(2024, 11, 25) + timedelta(hours=int(random.integers(24 * 100)))

    def generate_line() -> str:
        special_values = {"None": "n/a", "nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
        return ";".join(
            special_values.get(str(value), str(value)) for value in fields(random)
        )

    def generate_message(index: int) -> tuple:
        sample_id = 3 * int(random.integers(2 * rows)) - 50 if index % 3 else 10
        tested_at = generate_timestamp() if index % 11 else None
        revision = int(random.integers(1, 4))
        return (
            2**40 + index,
            sample_id,
            revision,
            generate_winery_id(),
            tested_at,
            generate_timestamp(),
            *fields(random),
        )

    def generate_embedding() -> list:
        values = [NAN if value is None else value for value in fields(random)[:11]]
        with np.errstate(invalid="ignore"):
            return list((values - FEATURE_MEANS) / FEATURE_STDDEVS @ projection_matrix)

    projection_matrix = random.normal(size=(11, 64))
    messages = [generate_message(index) for index in range((rows + 1) // 2)]
    files = {
        1: [HEADER],
        2: [" \t", ""],
        3: ["", " ", HEADER, *(generate_line() for _ in range(rows))],
    }
    embeddings = [
        (vec_id, generate_embedding(), vec_id % 3 or None)
        for vec_id in range(min(rows, 300))
    ]
    if rows > 100:
        files[4] = [
            generate_line(),
            generate_line(),
            "",
            HEADER,
            "# new tray",
            generate_line() + ';"a;b";;',
            "7;0,3",
            generate_line(),
        ]
        embeddings += [
            (-1, None, 1),
            (-2, [1.0] * 63, 1),
            (-3, [None] * 64, 1),
            (-4, [], None),
        ]

    styles = FEATURE_MEANS + FEATURE_STDDEVS * random.normal(size=(8, 11))
    styles[:2] = FEATURE_MEANS - FEATURE_STDDEVS * 0.9, FEATURE_MEANS + FEATURE_STDDEVS
    styles[4], styles[7] = styles[2], FEATURE_MEANS * 50
    tables = {
        "lab_samples": [
            (3 * i - 50, generate_winery_id(), generate_timestamp(), *fields(random))
            for i in range(rows)
        ],
        "lab_arrivals": messages + messages[::10] + messages[:1] * (rows // 5),
        "lab_lines": [
            (file_id, line_no, text)
            for file_id, lines in files.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        "given_centers": [
            (10 * i, f"style {i}", *style) for i, style in enumerate(styles)
        ],
        "center_colors": [(10 * i, *random.random(3)) for i in range(1, 10)],
        "run_settings": [
            (1, 2, False, True),
            (2, 7, True, True),
            (3, 3, True, False),
            (4, 2, False, True),
            (5, 1, False, True),
            (6, 8, True, False),
        ],
        "embeddings": embeddings,
    }
    for name, table_rows in tables.items():
        shuffled = [table_rows[index] for index in random.permutation(len(table_rows))]
        write_table(folder / f"{name}.parquet", name, shuffled)


DATASET_BUILDERS = {
    "awkward": partial(_write_lab_dataset, rows=900, fields=_generate_edge_case_fields),
    "all_equal": partial(_write_lab_dataset, rows=49, fields=_generate_constant_fields),
    "one_row": partial(_write_lab_dataset, rows=1, fields=_generate_constant_fields),
    "no_rows": partial(_write_lab_dataset, rows=0, fields=_generate_constant_fields),
}
