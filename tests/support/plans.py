"""Helpers for inspecting query plans and temporarily overriding Spark configuration."""

import io
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return explain_plan(df, "simple").split("\n+- == Initial Plan ==")[0]


def count_executed_scans(plan: str) -> int:
    """Count executed file scans. Scans in a subquery's initial plan have no ``ColumnarToRow``."""
    return len(re.findall(r"ColumnarToRow\n.*FileScan", plan))
