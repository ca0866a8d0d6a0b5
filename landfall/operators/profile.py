"""Profiling for documents whose schema is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions import variants
from landfall.functions.numbers import percent
from landfall.functions.sql import Sql, literals, aliased_columns, struct
from landfall.operators.evaluation import with_columns

# A field is optional if it is present in less than this percentage of documents.
OPTIONAL_THRESHOLD_PCT = 95


def count_document_frequency(
    df: DataFrame, terms: Sql, weight: Sql = "1", expected: Sequence[str] = ()
) -> DataFrame:
    """Count the documents that contain each term.

    Returns ``trait`` (the term), ``holders`` (its document frequency) and ``documents`` (the total).

    ``terms`` is an array without nulls or duplicates; ``expected`` terms get a row even if no
    document contains them. The total is counted through a null sentinel term appended to every
    document, so both counts come from a single scan.
    """
    exploded_df = df.selectExpr(
        f"explode(array_append({terms}, NULL)) AS trait", f"{weight} AS weight"
    )
    if expected:
        zero_counts_sql = f"SELECT explode(array({literals(expected)}, NULL)), 0"
        exploded_df = exploded_df.union(df.sparkSession.sql(zero_counts_sql))
    # A filter on the trait column would be pushed below the shuffle and prevent exchange reuse.
    counts_df = exploded_df.groupBy("trait").agg(
        *aliased_columns(
            holders="IF(trait IS NULL, NULL, sum(weight))",
            documents="IF(trait IS NULL, sum(weight), NULL)",
        )
    )
    total = counts_df.selectExpr("sum(documents)").scalar()
    return counts_df.filter("holders IS NOT NULL").withColumn("documents", total)


def _is_optional(present_count: Sql) -> Sql:
    return f"{present_count} * 100 < documents * {OPTIONAL_THRESHOLD_PCT}"


def field_presence(df: DataFrame, keys: Sql, required_keys: Sequence[str]) -> DataFrame:
    """Count the documents that contain each key. Required keys get a row even if never present."""
    return count_document_frequency(df, keys, expected=required_keys).select(
        *aliased_columns(
            field="trait",
            present_count="holders",
            missing_count="documents - holders",
            present_pct=percent("holders", "documents"),
            is_optional=_is_optional("holders"),
            is_required=f"array_contains(array({literals(required_keys)}), trait)",
        )
    )


def field_type_counts(df: DataFrame, field_types: Sql) -> DataFrame:
    """Count documents per field and value type, given a :func:`variant_field_types` column."""
    present_count = "sum(holders) OVER (PARTITION BY field)"
    return with_columns(
        count_document_frequency(df, field_types).selectExpr(
            "trait.*", "holders", "documents"
        ),
        kind_count="holders",
        present_count=present_count,
        present_pct=percent(present_count, "documents"),
        is_optional=_is_optional(present_count),
        is_nested="bool_or(kind = 'dict') OVER (PARTITION BY field)",
    ).drop("holders", "documents")


def variant_field_types(variant_map: Sql) -> Sql:
    """Build an array with the name (``field``) and type (``kind``) of each variant map entry."""
    field_type = struct(field="_member.key", kind=variants.kind("_member.value"))
    return f"transform(map_entries({variant_map}), _member -> {field_type})"
