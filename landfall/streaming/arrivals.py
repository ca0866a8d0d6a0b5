"""Deduplicate a stream by key, no matter how late the duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

NUM_SALT_BUCKETS = 64


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key.

    Keys are retained in Spark's state store without a watermark, so a batch looks up only its own.
    To limit skew, a salted first pass deduplicates hot keys across many tasks, so only a few
    rows per key reach the final pass.
    """
    salted_df = stream_df.selectExpr(
        "*", f"spark_partition_id() % {NUM_SALT_BUCKETS} AS _salt"
    )
    return (
        salted_df.dropDuplicates([*key, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key))
    )
