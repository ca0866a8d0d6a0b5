"""Helpers that control Spark plan evaluation, caching and concurrency."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.sql import Sql, aliased_columns, struct
from landfall.session import clone_session

Step = Callable[[DataFrame], DataFrame]

# By default a cached plan keeps all shuffle partitions, however small, and each becomes a file.
# Coalesce them, but less aggressively than usual, because data worth caching is more expensive
# to process than its size suggests.
_CACHING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def with_columns(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def evaluate_once(rows: DataFrame, /, **columns: Sql) -> DataFrame:
    """Add expensive columns, such as parsed documents, so that each is computed once per row.

    After ``withColumn``, Spark inlines the expression into every downstream filter on that column.
    It can't do so with the output of a generator.
    """
    return rows.selectExpr("*", f"inline(array({struct(**columns)}))")


def evaluate(rows: DataFrame) -> None:
    """Force evaluation for its side effects by writing to the noop sink."""
    rows.write.save(format="noop", mode="append")


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session so it is planned with that session's config."""
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse. Lost partitions are recomputed from lineage.

    Concurrent actions on an unmaterialized cache could each compute it. Materializing it also
    gives Spark accurate size statistics for deciding whether to broadcast the DataFrame.
    """
    bind_to_session(rows, clone_session(rows.sparkSession, _CACHING_CONF)).persist()
    try:
        evaluate(rows.select())
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_aggregates(rows: DataFrame, /, **aggregates: Sql) -> dict[str, Any]:
    """Compute global aggregates and collect them to the driver as a dict."""
    return rows.agg(*aliased_columns(**aggregates)).first().asDict()


def with_row_count(rows: DataFrame, name: str, other_df: DataFrame) -> DataFrame:
    """Add a column with the row count of ``other_df``, using a scalar subquery."""
    return rows.withColumn(name, other_df.selectExpr("count(*)").scalar())
