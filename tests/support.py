"""Shared test helpers for building DataFrames, comparing rows and inspecting query plans."""

import math
import os
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from millrace.datasets import SCHEMAS
from millrace.frames import create_small_frame
from millrace.operators.skew import MAX_ROWS_PER_KEY_SETTING
from millrace.session import build_session, override_settings

# Force small test inputs through the code paths for very large and heavily skewed tables.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MAX_ROWS_PER_KEY_SETTING: "3",
}
# Tests run many tiny jobs, for which the JVM's optimising compiler never pays off.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def local_session() -> SparkSession:
    """Create a local session in a time zone with daylight saving, to expose UTC assumptions."""
    spark = build_session(
        "millrace-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_input_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with null."""
    columns = StructType.fromDDL(SCHEMAS[table_name]).names
    assert all(set(row) <= set(columns) for row in rows)
    return create_small_frame(
        spark,
        [[row.get(column) for column in columns] for row in rows],
        SCHEMAS[table_name],
    )


def row_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with override_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def capture_physical_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Run an action and return the physical plans of its queries from Spark's listener events."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_id = get_latest_execution_id() + 1
    action()
    executions = (
        status_store.execution(execution_id).get()
        for execution_id in range(first_id, get_latest_execution_id() + 1)
    )
    return [execution.physicalPlanDescription() for execution in executions]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for floats."""
    assert _schema_string(actual) == _schema_string(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
