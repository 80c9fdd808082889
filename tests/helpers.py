"""Helpers for building small test inputs and comparing results."""

import csv
import math
import operator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridcast.ml.blocks import sum_partials
from gridcast.ml.store import ddl_to_arrow_schema
from gridcast.sources.schemas import SCHEMAS

# Default values for columns that a test does not specify.
DEFAULTS = {"series_id": 1, "season": 2024, "round_no": 1, "run_id": 1}


class InProcessBlocks:
    """In-process fake for distributed training blocks that avoids a Spark job per pass."""

    def __init__(self, blocks):
        self.blocks = list(blocks)

    def total(self, statistic_fn, *args, add=operator.add):
        return sum_partials((statistic_fn(block, *args) for block in self.blocks), add)

    def changed(self, transform):
        return InProcessBlocks(map(transform, self.blocks))

    def release(self):
        pass


def records(columns: str, rows, **overrides) -> list[dict]:
    return [
        {**DEFAULTS, **overrides, **dict(zip(columns.split(), row, strict=True))}
        for row in rows
    ]


def make_df(
    spark: SparkSession, schema: str, columns: str, rows, **overrides
) -> DataFrame:
    """Build a DataFrame from a subset of columns. ``schema`` is a source table name or DDL."""
    arrow_schema = ddl_to_arrow_schema(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(records(columns, rows, **overrides), arrow_schema)
    )


def append_table_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Atomically add a Parquet file to a table so that streams never read a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(rows, ddl_to_arrow_schema(SCHEMAS[name]))
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def sample(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def copy_tables_except(source_dir: str, target_dir: Path, *excluded: str) -> None:
    for name in SCHEMAS.keys() - set(excluded):
        append_table_file(target_dir, name, sample(source_dir, name))


def values(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*columns.split()).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def bytes_read(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    return sum(
        Path(uri.removeprefix("file://")).stat().st_size for uri in df.inputFiles()
    )


def parquet_rows_scanned(df: DataFrame) -> int:
    """Execute the query and count the rows output by its Parquet scans after data skipping."""

    def count_scanned_rows(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scanned_rows(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scanned_rows(plan.plan())
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return count_scanned_rows(df._jdf.queryExecution().executedPlan())


def run_sql(data_dir: str | Path, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory and any extra named tables."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert actual_field.type == expected_field.type or pa.types.is_timestamp(
            actual_field.type
        ), actual_field.name
    sort_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [(row[c] is None, row[c]) for c in sort_cols],
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert value == expected_row[name], (actual_row, expected_row)


def csv_tables(root_dir: Path) -> dict[str, list[list[str]]]:
    """Return the rows of each subdirectory's single CSV file, keyed by relative directory path."""
    tables = {}
    for path in root_dir.rglob("*.csv"):
        name = str(path.parent.relative_to(root_dir))
        assert name not in tables, f"{name} has more than one file"
        with path.open(newline="", encoding="utf-8") as file:
            tables[name] = list(csv.reader(file))
    return tables
