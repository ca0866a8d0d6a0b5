"""Check a job's output against its reference SQL in DuckDB, falling back to its Python model."""

from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

from landfall.registry import discover_jobs
from landfall.schemas import INPUT_TABLES
from tests.support import models
from tests.support.tables import Rows, assert_same_rows


def get_expected_sql(job_name: str) -> str | None:
    package = discover_jobs()[job_name].__module__.removesuffix(".jobs")
    return getattr(import_module(f"{package}.expected"), job_name.upper(), None)


def run_sql(sql: str, input_dir: Path) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in INPUT_TABLES:
            path = input_dir / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_expected_rows(
    job_name: str, rows: Rows, input_dir: Path
) -> pa.Schema | None:
    """Assert that `rows` match the job's expected output and return the SQL result schema, if any."""
    if sql := get_expected_sql(job_name):
        expected = run_sql(sql, input_dir)
        assert_same_rows(rows, expected.to_pylist())
        return expected.schema
    return getattr(models, job_name)(rows, input_dir)
