"""Test helpers for comparing results, building small inputs and injecting failures."""

import math
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator, TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.plans.statements import get_query_sql
from sluicebox.sources.catalog import SCHEMAS
from sluicebox.sources.tables import Table


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(result: DataFrame | list[dict], key: str) -> dict:
    """Return the rows indexed by the ``key`` column, asserting that its values are unique."""
    rows = result if isinstance(result, list) else collect_rows(result)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def run_reference_sql(query: Callable, data_dir: str) -> list[dict]:
    return run_sql(data_dir, get_query_sql(query))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict], tolerance=1e-9
) -> None:
    """Assert that rows and columns match, ignoring row order. Doubles may differ by ``tolerance``."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), (actual_row, expected_row)


def make_table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's catalog schema, filling missing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return frame(
        spark,
        schema,
        [tuple(row.get(column) for column in schema.names) for row in rows],
    )


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from literal rows. Going through Arrow keeps Python workers out of its plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def deliver(df: DataFrame, output_dir: Path | str) -> None:
    """Write ``df`` as a new Parquet file in ``output_dir``, where a streaming file source can pick it up."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), Path(output_dir) / f"{uuid.uuid4().hex}.parquet")


def crash_after_write(table: Table, run_stream: Callable[[], None]) -> None:
    """Run a stream and fail it after it writes to ``table`` but before it commits the batch to its checkpoint."""
    original_append = table.append

    def append_and_fail(df: DataFrame, commit_id: str | None = None) -> None:
        original_append(df, commit_id)
        raise ConnectionError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(table, "append", append_and_fail)
        run_stream()


def frail(df: DataFrame) -> DataFrame:
    """Return the same rows in three partitions whose tasks each fail midway through their first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, 10)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("simulated loss of an executor")
            yield batch[10:]

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, adding the row count to ``accumulator`` each time they are read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: dict) -> tuple:
    exact_values = [
        value
        for value in row.values()
        if not _contains_floats(value) and value is not None
    ]
    float_values = [value for value in row.values() if isinstance(value, float)]
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in exact_values
    ], float_values


def _contains_floats(value) -> bool:
    return isinstance(value, float) or (
        isinstance(value, list) and any(map(_contains_floats, value))
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
