"""Order-dependent operations that sort each key's rows in buckets rather than all at once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sql import Sql, literal, aliased_columns
from landfall.functions.times import interval_start
from landfall.operators.evaluation import with_columns
from landfall.operators.joins import lookup_join

TIME_SLICES = ("1 second", "1 hour")
BANDS_PER_DOUBLING = 64


def _with_neighbour(
    window_func: str,
    output_col: str,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute lag or lead within each second, then within each hour, then across hours.

    Only the first and last row of a time bucket move to the next level. Interior rows are already
    resolved and stay in their bucket. Window partition size is therefore bounded by time, not data
    volume: at most a million rows for a second, 7,200 for an hour, and 48 per day for a whole key.
    """
    neighbour_expr = f"{window_func}(struct({', '.join([time_col, *value_cols])}))"
    result_df = df.selectExpr("*", f"NULL AS {output_col}", "NULL AS _settled_in")
    for interval in (*TIME_SLICES, None):
        bucket_start = interval_start(time_col, interval) if interval else "NULL"
        window = f"OVER (PARTITION BY {', '.join(keys)}, _settled_in, _slice ORDER BY {time_col})"
        is_interior = f"isnotnull(lag({time_col}) {window}) AND isnotnull(lead({time_col}) {window})"
        result_df = result_df.selectExpr("*", f"{bucket_start} AS _slice").selectExpr(
            *df.columns,
            f"coalesce({output_col}, {neighbour_expr} {window}) AS {output_col}",
            f"coalesce(_settled_in, IF({is_interior}, _slice, NULL)) AS _settled_in",
        )
    return result_df.drop("_settled_in")


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``previous`` struct with ``time_col`` and ``value_cols`` from the key's previous row.

    It is null on a key's first row. Timestamps must be non-null and unique within a key.
    """
    return _with_neighbour("lag", "previous", df, keys, time_col, value_cols)


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a ``next`` struct from the key's next row. See :func:`with_previous`."""
    return _with_neighbour("lead", "next", df, keys, time_col, value_cols)


def median_and_maximum(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` and ``maximum`` of each key's non-null values.

    Spark's ``median`` holds all of a key's values in one task's memory. Here a logarithmic
    histogram finds the one or two buckets, each about 1% wide, that contain the middle ranks, and
    only their distinct values are sorted. Keys must not be null.
    """

    def contains_median(preceding_count: str, size: str) -> Sql:
        return f"{preceding_count} * 2 <= total AND ({preceding_count} + {size}) * 2 >= total"

    partition_by = f"PARTITION BY {', '.join(keys)}"
    bucket = f"int(sign({value_col}) * floor(log2(1 + abs({value_col}) * 1e6) * {BANDS_PER_DOUBLING}))"
    # A non-nullable band column avoids an inferred join filter, so both sides reuse one shuffle.
    value_counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*aliased_columns(copies="count(*)", band=f"coalesce({bucket}, 0)"))
    )
    histogram_df = with_columns(
        value_counts_df.groupBy(*keys, "band").agg(
            *aliased_columns(size="sum(copies)", top=f"max({value_col})")
        ),
        below=f"sum(size) OVER ({partition_by} ORDER BY band) - size",
        total=f"sum(size) OVER ({partition_by})",
        highest=f"max(top) OVER ({partition_by})",
    )
    median_buckets_df = histogram_df.filter(contains_median("below", "size"))
    running_window = f"OVER ({partition_by} ORDER BY {value_col})"
    ranked_df = with_columns(
        lookup_join(value_counts_df, median_buckets_df, [*keys, "band"], "inner"),
        lesser=f"min(below) {running_window} + sum(copies) {running_window} - copies",
    )
    median_df = ranked_df.filter(contains_median("lesser", "copies"))
    return median_df.groupBy(*keys).agg(
        *aliased_columns(median=f"avg({value_col})", maximum="max(highest)")
    )


def calendar(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    days_df = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return days_df.selectExpr(f"date_add({literal(start_date)}, int(id)) AS {date_col}")
