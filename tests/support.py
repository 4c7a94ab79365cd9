"""Shared test helpers: DuckDB queries over a data directory, row assertions, and test data builders."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final physical plan of each query run in the block."""

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 100), 100)
        return {
            run.executionId(): run for run in map(recent.apply, range(recent.size()))
        }

    last_run_id = max(get_recent_executions(), default=-1)
    plans = []
    yield plans
    plans.extend(
        run.physicalPlanDescription()
        for run_id, run in get_recent_executions().items()
        if run_id > last_run_id
    )


def count_scans(plans: Iterable[str], table_name: str) -> int:
    """Count the scans of a source table in formatted plans, ignoring those only in the initial AQE plan."""
    scan_count = 0
    for plan in plans:
        initial_plan = "".join(
            re.findall(r"== Initial Plan ==.*?\n\n", plan, re.DOTALL)
        )
        node_ids = re.findall(
            rf"^\((\d+)\) Scan parquet *\n(?:.+\n)*?Location: .*/{table_name}\.parquet",
            plan,
            re.MULTILINE,
        )
        final_plan = plan.split("== Initial Plan ==")[0]
        scan_count += sum(
            f"({node_id})" in final_plan or f"({node_id})" not in initial_plan
            for node_id in set(node_ids)
        )
    return scan_count


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the total number of shuffle records written by an already collected DataFrame."""
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return total


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_rows(
    data_dir: str, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    """Run a DuckDB query and return its rows. If given, ``columns`` must match the query's columns and sets their order."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        result_columns = list(result.columns)
        rows = result.fetchall()
    if columns is None:
        return rows
    assert sorted(columns) == sorted(result_columns)
    return [tuple(row[result_columns.index(name)] for name in columns) for row in rows]


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=list(result.columns))


def _sort_key(row: Sequence) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in value and type, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} instead of {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_rows(df.collect(), query_rows(data_dir, sql, df.columns))


def brute_force_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked fraud/non-fraud pairs, counting ties as half."""
    fraud_scores = scores[labels == 1].to_numpy()[:, None]
    normal_scores = scores[labels == 0].to_numpy()
    return float(
        (fraud_scores > normal_scores).mean()
        + (fraud_scores == normal_scores).mean() / 2
    )


def write_table(
    data_dir: Path | str,
    table_name: str,
    rows: Sequence[dict] | pa.Table,
    part: int = 0,
) -> None:
    """Write one Parquet part file to a source table."""
    schema = pa.schema(
        (column.split()[0], _ARROW_TYPES[column.split()[1]])
        for column in SCHEMAS[table_name].split(",")
    )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows), schema)
    )
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_transaction(
    key: str, user_id: str, time: str = "2024-01-01", **overrides: object
) -> dict:
    return {
        "id": key,
        "user_id": user_id,
        "created_date": datetime.fromisoformat(time),
        "currency": "GBP",
        "amount": 100,
        "amount_usd": 125,
        "state": "COMPLETED",
        "entry_method": "chip",
        "type": "CARD_PAYMENT",
        "source": "ALDER",
        **overrides,
    }


def make_message(
    message_id: int,
    key: str | None,
    user_id: str | None,
    time: str = "2024-02-01",
    **overrides: object,
) -> dict:
    return {
        "message_id": message_id,
        "sent_at": datetime(2024, 3, 1),
        **make_transaction(key, user_id, time, **overrides),
    }


def make_user(key: str, is_fraudster: bool = False, **overrides: object) -> dict:
    return {
        "id": key,
        "is_fraudster": is_fraudster,
        "has_email": True,
        "created_date": datetime(2023, 1, 1),
        "terms_version": date(2023, 1, 15),
        "state": "LOCKED" if is_fraudster else "ACTIVE",
        **overrides,
    }


def make_logged_score(
    transaction_id: str,
    user_id: str,
    score: float | None,
    model: str = "live",
    time: str = "2024-01-01",
    **overrides,
) -> dict:
    return {
        "transaction_id": transaction_id,
        "user_id": user_id,
        "score": score,
        "model": model,
        "scored_at": datetime.fromisoformat(time),
        **overrides,
    }


def make_landed_file(batch_id: int, table_name: str, *lines: str) -> list[dict]:
    """Build the ``csv_lines`` rows for one landed file. The first line is the header."""
    return [
        {
            "batch_id": batch_id,
            "table_name": table_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]
