"""Skew-tolerant equi-joins in which either side may be large.

No broadcast hints are used: Spark broadcasts a side only if its size is below the threshold,
and otherwise shuffles both.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.evaluation import with_columns


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Spark's skew join optimization applies only if both sides come directly from a shuffle,
    which a lookup just grouped by the join key does not. Passing it through a generator
    hides its partitioning and forces a separate shuffle.
    """
    return df.join(lookup_df.selectExpr("inline(array(struct(*)))"), list(keys), how)


def hide_partitioning(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide a join's output partitioning by wrapping each key in a no-op expression.

    Spark would otherwise keep a skewed key in one task to avoid a downstream shuffle.
    """
    return with_columns(joined_df, **{key: f"greatest({key}, {key})" for key in keys})


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(*keys).distinct()


def _filter_by_key(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return hide_partitioning(
        lookup_join(df, _distinct_keys(lookup_df, keys), keys, how), keys
    ).to(df.schema)


def anti_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``lookup_df``, preserving duplicates."""
    return _filter_by_key(df, lookup_df, keys, "left_anti")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``lookup_df``, preserving duplicates."""
    return _filter_by_key(df, lookup_df, keys, "left_semi")


def flag_present(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``lookup_df``."""
    flags_df = _distinct_keys(lookup_df, keys).withColumn(flag_col, F.lit(True))
    return with_columns(
        lookup_join(df, flags_df, keys), **{flag_col: f"isnotnull({flag_col})"}
    )
