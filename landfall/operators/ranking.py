"""Top-N ranking and deduplication by key, with map-side reduction before the shuffle.

``order_by`` is a list of ``ORDER BY`` terms. Null is the smallest value in both sort directions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, aliased_columns


def descending(columns: Sequence[str]) -> list[Sql]:
    return [f"{column} DESC" for column in columns]


def top_rows(
    df: DataFrame,
    order_by: Sequence[Sql],
    limit: int,
    per: Sequence[str] = (),
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, globally or ``per`` key, ranked from 1.

    For limits below 1,000 Spark also applies the limit in each input task (as
    ``TakeOrderedAndProject`` or ``WindowGroupLimit``), so even a skewed key shuffles only
    ``limit`` rows per task.
    """
    partition_by = f"PARTITION BY {', '.join(per)}" if per else ""
    row_number = f"row_number() OVER ({partition_by} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number} AS {place}").filter(
        f"{place} <= {limit:d}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Sql]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts first by ``order_by``."""
    return top_rows(df, order_by, 1, per=keys, place="_place").drop("_place")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Also supports streaming."""
    value_cols = dict.fromkeys(
        name for name in (*order_cols, *df.columns) if name not in keys
    )
    max_df = df.groupBy(*keys).agg(
        *aliased_columns(_row=f"max(struct({', '.join(value_cols)}))")
    )
    # A generator hides the output ordering by key, which otherwise makes caching a batch fail.
    return max_df.selectExpr(*keys, "inline(array(_row))").select(*df.columns)
