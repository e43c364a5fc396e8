"""Builders for small input tables. All rows are synthetic test data."""

from datetime import UTC, datetime, timedelta
from itertools import count
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slopefit.sources.tables import SCHEMAS, create_dataframe

ALL_SCHEMAS = SCHEMAS | {
    "lineitem": "l_orderkey bigint, l_quantity double, l_discount double, l_tax double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
SPARSE_TYPE = "struct<width: int, indices: array<int>, vals: array<double>>"
MONDAY = datetime(2025, 1, 6, tzinfo=UTC)
NOT_FINITE = (None, nan, inf, -inf)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from MONDAY."""
    return MONDAY + timedelta(**offset)


def add_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Add one Parquet file to a table's directory. Missing fields are written as null."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table]))
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, tables: dict[str, list[dict]], files: int = 1) -> str:
    for name, rows in tables.items():
        for file_index in range(files):
            add_file(data_dir, name, rows[file_index::files])
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_observation(obs_id: int, x: tuple, label: float | None, **fields) -> dict:
    defaults = {"source_id": 1, "observed_at": MONDAY, "received_at": MONDAY}
    return (
        defaults
        | dict(zip(("x0", "x1", "x2"), x))
        | {"obs_id": obs_id, "label": label}
        | fields
    )


def make_observations(
    features: np.ndarray, labels: np.ndarray, first_id: int = 0, **fields
) -> list[dict]:
    samples = enumerate(zip(features.tolist(), labels.tolist()), first_id)
    return [
        make_observation(obs_id, x, label, **fields) for obs_id, (x, label) in samples
    ]


def make_request(request_id: int, x: tuple = (0.5, 0.5, 0.5), **fields) -> dict:
    features = dict(zip(("x0", "x1", "x2"), x))
    return (
        {"request_id": request_id, "source_id": 1, "requested_at": MONDAY}
        | features
        | fields
    )


def make_outcome(
    outcome_id: int, request_id: int | None, reported_at: datetime, label: float | None
) -> dict:
    return dict(
        outcome_id=outcome_id,
        request_id=request_id,
        reported_at=reported_at,
        label=label,
    )


def make_saved_model(
    model_id: int,
    coefficients: list | None,
    intercept: float | None,
    released_at: datetime | None,
) -> dict:
    return dict(
        model_id=model_id,
        coefficients=coefficients,
        intercept=intercept,
        released_at=released_at,
    )


def wide_samples(
    features: np.ndarray, labels: np.ndarray, first_id: int = 0
) -> list[dict]:
    samples = enumerate(zip(features.tolist(), labels.tolist()), first_id)
    return [
        {"sample_id": key, "features": x, "label": label} for key, (x, label) in samples
    ]


def sparse(indices: list | None, vals: list | None, width: int | None = 50_000) -> dict:
    return {"width": width, "indices": indices, "vals": vals}


def make_noisy_matrix(
    n_rows: int, seed: int = 0, noise: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Generate three uniform features and labels of 1.5 x0 + 0.3 x1 - 0.7 x2 + 2 plus noise."""
    rng = np.random.default_rng(seed)
    features = rng.random((n_rows, 3))
    return features, features @ [1.5, 0.3, -0.7] + 2 + noise * rng.standard_normal(
        n_rows
    )


def make_labelled_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray, first_id: int = 0
) -> DataFrame:
    rows = zip(count(first_id), features.tolist(), labels.tolist())
    return create_dataframe(
        spark, rows, "id bigint, features array<double>, label double"
    )


def _make_redelivery(row: dict, delay_days: int) -> dict:
    return row | {"received_at": row["received_at"] + timedelta(days=delay_days)}


def _edge_case_observations(rng: np.random.Generator) -> list[dict]:
    rows = make_observations(*make_noisy_matrix(900), first_id=-300)
    for row in rows:
        observed_at = at(days=rng.uniform(0, 63))
        row["source_id"] = [1, 1, 1, None, 99, int(rng.integers(2, 14))][
            rng.integers(6)
        ]
        row["observed_at"] = None if rng.random() < 0.03 else observed_at
        row["received_at"] = observed_at + timedelta(
            hours=rng.choice([-2.0, 1, 1, 48, 49, 400])
        )
        row["weight"] = [1.0, 1.0, 1.0, 2.5, 0.0, -1.0, *NOT_FINITE][rng.integers(10)]
        row["label"] += 8 * (rng.random() < 0.01)
    for row in rows[:200]:
        row["obs_id"] = 7
    for row in rows[:60]:
        row["received_at"] = at(days=30)
    for row in rows[200:240]:
        row |= {"source_id": 20, "x1": 0.1}
    for row in rows[240:280]:
        row |= {"source_id": 21, "x2": row["x0"] / 2}
    rows[300] |= {"observed_at": at(days=42), "x0": 0.0, "x1": 0.0, "x2": 0.0}
    rows[301] |= {"observed_at": at(days=61), "received_at": at(days=63)}
    corrections = [
        _make_redelivery(row, delay) | {"label": row["label"] + 0.1}
        for row, delay in zip(rows[400:490], [0, 1, 9] * 30)
    ]
    invalid_overrides = [
        {column: value}
        for column in ("x0", "x1", "x2", "label")
        for value in NOT_FINITE
    ]
    invalid_redeliveries = [
        _make_redelivery(row, delay) | override
        for row, override, delay in zip(
            rows[500:], invalid_overrides * 2, [0] * 16 + [8] * 16
        )
    ]
    return (
        rows
        + corrections
        + invalid_redeliveries
        + [rows[600] | {"observed_at": at(days=20)}] * 500
    )


def _edge_case_wide_samples(rng: np.random.Generator) -> list[dict]:
    unscaled = 0.3 * rng.standard_normal((240, 1)) + rng.standard_normal((240, 32))
    features = (unscaled + 2) * np.logspace(-2, 3, 32)
    features[:, 7] = 0.1
    labels = unscaled[:, :10] @ rng.standard_normal(10) + 5 + rng.standard_t(4, 240)
    rows = wide_samples(features, labels, first_id=-40)
    valid_features = rows[0]["features"]
    invalid_overrides = [
        {"features": vector}
        for vector in (None, [], valid_features[:31], valid_features * 2)
    ]
    invalid_overrides += [
        {"features": [*valid_features[:31], value]} for value in NOT_FINITE
    ]
    invalid_overrides += [{"label": value} for value in NOT_FINITE]
    keyed_overrides = enumerate([*invalid_overrides, *[{}] * 30], 1000)
    return rows + [
        rows[0] | override | {"sample_id": key} for key, override in keyed_overrides
    ]


def _edge_case_sparse_samples(rng: np.random.Generator) -> list[dict]:
    vectors = []
    for _ in range(150):
        indices = sorted(
            {0, *rng.integers(1, 60, 4).tolist(), int(rng.integers(50_000))}
        )
        values = rng.random(len(indices))
        vectors.append(sparse(indices, (values / np.linalg.norm(values)).tolist()))
    vectors += [
        sparse([], []),
        sparse([49_999], [0.0]),
        None,
        sparse([1], [1.0], width=10),
    ]
    vectors += [sparse(None, [1.0]), sparse([1], None), sparse([1], [1.0], width=None)]
    invalid_indices = [2, 1], [1, 1], [-1, 3], [3, 50_000], [None, 3], [3, None], [3]
    vectors += [sparse(indices, [1.0, 1.0]) for indices in invalid_indices]
    vectors += [sparse([1], [value]) for value in NOT_FINITE]
    labels = [*NOT_FINITE, *(3 + rng.standard_normal(len(vectors))).tolist()]
    rows = [
        {"sample_id": key, "features": vector, "label": label}
        for key, (vector, label) in enumerate(zip(vectors, labels), -20)
    ]
    return rows + [rows[10]] * 80


def _edge_case_lines(rng: np.random.Generator) -> list[dict]:
    formats = ("{:.6f}", " {:e}\t", "{:+.4E}\r")
    lines = [
        ",".join(formats[i % 3].format(value) for value in values)
        for i, values in enumerate(np.column_stack(make_noisy_matrix(60, seed=1)))
    ]
    # Deliberately corrupted lines.
    lines += [
        None,
        "",
        " \t\r",
        "x0,x1,x2,label",
        " x0 , x1,x2,label\r",
        "X0,x1,x2,label",
    ]
    lines += [
        "1,2,3",
        "1,2,3,4,5",
        "1,2,3,4,",
        ",,,",
        "1,2,3,4\n",
        "1,2,3,4;" * 2000,
        lines[0],
    ]
    edge_case_fields = (
        "NA",
        "NaN",
        "1e999",
        "1.5d",
        "−1",
        ".5",
        "5.",
        "1 2",
        "٣",
        "# 1",
    )
    lines += [f"{field},2,3,4" for field in edge_case_fields]
    rng.shuffle(lines)
    return [
        {"line_id": i, "file_name": f"part{i % 2}.csv", "line_no": i // 2 + 1}
        | {"raw_text": line}
        for i, line in enumerate(lines)
    ]


def _edge_case_requests(rng: np.random.Generator) -> list[dict]:
    rows = [
        make_request(
            key,
            tuple(rng.random(3).tolist()),
            source_id=[1, 1, None, 99, 20, 21, 3, 500][key % 8],
            pinned_model_id=[None, None, None, 1, 4, 6, 404][key % 7],
            requested_at=at(days=rng.uniform(-1, 63)),
        )
        for key in range(-10, 200)
    ]
    rows += [
        make_request(300 + i, (0.5, value, 0.5)) for i, value in enumerate(NOT_FINITE)
    ]
    rows += [
        make_request(400 + i, requested_at=at(days=20, microseconds=i))
        for i in (-1, 0, 1)
    ]
    return [*rows, make_request(500, requested_at=at(days=61)), *[rows[20]] * 100]


def _edge_case_outcomes(rng: np.random.Generator, requests: list[dict]) -> list[dict]:
    rows = []
    for key, request in enumerate(requests[5:] + requests[10:90]):
        delay = timedelta(hours=rng.choice([-1.0, 0, 5, 5, 72, 72.001]))
        label = NOT_FINITE[key % 4] if key % 11 == 0 else 2 + rng.random()
        rows.append(
            make_outcome(
                key, request["request_id"], request["requested_at"] + delay, label
            )
        )
    rows += [make_outcome(-1, None, MONDAY, 1.0), make_outcome(-2, 9999, MONDAY, 1.0)]
    return [*rows, make_outcome(-3, 500, at(days=64), 1.0), *[rows[1]] * 50]


def _edge_case_models(rng: np.random.Generator) -> list[dict]:
    return [
        make_saved_model(1, [1.0, 0.0, 0.0], 2.0, at(days=2)),
        make_saved_model(2, [1.4, 0.2, -0.6], 2.1, at(days=20)),
        make_saved_model(3, [1.6, 0.4, -0.8], 1.9, at(days=20)),
        make_saved_model(4, [1.5, 0.3, -0.7], 2.0, None),
        make_saved_model(-5, [1.0, 0.0, 0.0], 2.0, at(days=2, hours=12)),
        make_saved_model(6, [1.0, None, 0.0], 2.0, at(days=30)),
        make_saved_model(7, [1.0, 0.0], 2.0, at(days=31)),
        make_saved_model(8, [1.0, 0.0, 0.0], nan, at(days=32)),
        make_saved_model(9, None, 2.0, at(days=33)),
        make_saved_model(10, rng.standard_normal(32).tolist(), 5.0, MONDAY),
        make_saved_model(11, [inf] * 32, 5.0, at(days=1)),
        make_saved_model(
            12, rng.standard_normal(50_000).round(2).tolist(), 3.0, MONDAY
        ),
    ]


def _edge_case_trials() -> list[dict]:
    trial_params = [
        (None, None, None, None),
        (0.3, 25, 4, False),
        (0.1, 30, 2**31 - 1, True),
        (0.5, 0, 3, True),
        (3.0, 1000, 1, True),
        (1.3, 5, 1, True),
        *((step_size, 5, 1, True) for step_size in (0.0, -1.0, nan, inf)),
        (0.5, -1, 1, True),
        (0.5, 5, 0, True),
    ]
    columns = ("trial_id", "step_size", "max_iter", "num_batches", "fit_intercept")
    return [
        dict(zip(columns, (key, *values))) for key, values in enumerate(trial_params)
    ]


def edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with negative IDs, boundary values and skew (a third of rows on one key)."""
    rng = np.random.default_rng(7)
    kinds = [
        "Thermal",
        " thermal  ",
        "PIÉZO",
        "piézo",
        "圧力",
        "",
        "  ",
        None,
        "Unknown",
        "a\tb\t",
    ]
    lineitem_values = (rng.random((300, 3)) * [50, 0.1, 0.08]).tolist()
    lineitem_values += [lineitem_values[0]] * 150 + [
        [1.0, value, 0.0] for value in NOT_FINITE
    ]
    vectors = (rng.standard_normal((200, 64)) / 8).tolist()
    vectors += [vectors[0]] * 100 + [None, [], [0.0] * 63, [nan] * 64, [None] * 64]
    requests = _edge_case_requests(rng)
    return {
        "observations": _edge_case_observations(rng),
        "sources": [
            {"source_id": key, "kind": kind} for key, kind in enumerate(kinds, 1)
        ],
        "wide_samples": _edge_case_wide_samples(rng),
        "sparse_samples": _edge_case_sparse_samples(rng),
        "matrix_lines": _edge_case_lines(rng),
        "score_requests": requests,
        "outcomes": _edge_case_outcomes(rng, requests),
        "saved_models": _edge_case_models(rng),
        "param_maps": _edge_case_trials(),
        "lineitem": [
            {
                "l_orderkey": 1,
                "l_quantity": quantity,
                "l_discount": discount,
                "l_tax": tax,
            }
            for quantity, discount, tax in lineitem_values
        ],
        "embeddings": [
            {"vec_id": key, "embedding": vector} for key, vector in enumerate(vectors)
        ],
    }
