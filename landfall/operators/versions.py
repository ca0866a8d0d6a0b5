"""Versioned records: last-write-wins upserts, SCD Type 2 history and point-in-time snapshots."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from landfall.functions.sql import literal, aliased_columns
from landfall.operators.evaluation import Step, cached, with_columns
from landfall.operators.joins import lookup_join
from landfall.operators.ranking import descending, first_per_key
from landfall.operators.sequences import with_next


def get_effective_upserts(
    source: DataFrame, target: DataFrame, key: str, modified: str
) -> DataFrame:
    """Filter ``source``, with one row per key, to the rows a merge into ``target`` would apply.

    ``is_known`` distinguishes updates from inserts. An update requires ``modified`` to be strictly
    later than in at least one target row with that key, so a null on either side never updates.
    ``is_partial`` is true if the key also has target rows that the update doesn't replace.
    """
    target_stats_df = target.groupBy(key).agg(
        *aliased_columns(
            _oldest=f"min({modified})",
            _newest=f"IF(every({modified} IS NOT NULL), max({modified}), NULL)",
            is_known="true",
        )
    )
    joined_df = with_columns(
        lookup_join(source, target_stats_df, [key]),
        is_known="isnotnull(is_known)",
        is_partial=f"isnotnull(is_known) AND ({modified} > _newest) IS NOT TRUE",
    )
    return joined_df.filter(f"NOT is_known OR {modified} > _oldest").drop(
        "_oldest", "_newest"
    )


@contextmanager
def merged_rows(
    changes: DataFrame, target: DataFrame, key: str, modified: str, look_up: Step
) -> Iterator[DataFrame]:
    """Yield the post-merge rows for the keys returned by :func:`get_effective_upserts`.

    ``action`` is ``inserted``, ``updated``, or ``kept`` for a target row that shares its key
    with an updated row but is not older than the change itself.

    Only kept rows need ``target`` columns beyond the key and timestamp, and ``look_up`` must
    return the target rows for their keys. Those keys are cached for the duration of the context,
    so Spark knows when the set is small and can then select the rows without a shuffle.
    """
    columns = [key, *(name for name in target.columns if name != key)]
    timestamps_df = target.selectExpr(key, f"{modified} AS _stored")
    matched_df = lookup_join(timestamps_df, changes.filter("is_known"), [key], "inner")
    with cached(
        changes.filter("is_partial").selectExpr(key, f"{modified} AS _changed")
    ) as partial_df:
        existing_df = lookup_join(look_up(partial_df), partial_df, [key], "inner")
        dfs_by_action = {
            "inserted": changes.filter("NOT is_known"),
            "updated": matched_df.filter(f"{modified} > _stored"),
            "kept": existing_df.filter(f"(_changed > {modified}) IS NOT TRUE"),
        }
        dfs = (
            df.selectExpr(*columns, f"'{name}' AS action")
            for name, df in dfs_by_action.items()
        )
        yield reduce(DataFrame.union, dfs)


def validity_periods(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 history: one row per key and ``valid_from``, valid until the next version.

    Ties on ``valid_from`` keep the greatest row by ``precedence``. Adds ``valid_to``
    and ``is_current``; rows with a null ``valid_from`` are dropped.
    """
    dated_df = df.filter("valid_from IS NOT NULL")
    versions_df = first_per_key(dated_df, [key, "valid_from"], descending(precedence))
    return with_next(versions_df, [key], "valid_from").selectExpr(
        *df.columns, "next.valid_from AS valid_to", "isnull(next) AS is_current"
    )


def valid_between(history_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the versions whose validity period overlaps ``start`` to ``end``, inclusive."""
    return history_df.filter(
        f"valid_from <= {literal(end)} AND (is_current OR valid_to > {literal(start)})"
    )


def state_as_of(
    df: DataFrame, key: str, precedence: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return each key's ``precedence`` columns as of a timestamp, in a single aggregation.

    The first of those columns is the modification time. ``changed_later`` indicates whether
    the key has a version after ``as_of``.
    """
    modified = precedence[0]
    snapshot_df = df.groupBy(key).agg(
        *aliased_columns(
            state=f"max(IF({modified} <= {literal(as_of)}, struct({', '.join(precedence)}), NULL))",
            changed_later=f"max({modified}) > {literal(as_of)}",
        )
    )
    return snapshot_df.filter("state IS NOT NULL").selectExpr(
        key, "state.*", "changed_later"
    )
