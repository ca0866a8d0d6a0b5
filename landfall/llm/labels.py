"""Label aggregation and holdout folds for the classifiers."""

from pyspark.sql import DataFrame

from landfall.functions.sql import Sql, aliased_columns, quoted


def in_fold(fold: int, num_folds: int, doc_id: str = "doc_id") -> Sql:
    """Build a predicate that selects a fold by the CRC-32 of the id string. Null ids never match."""
    return f"(crc32(binary(string({quoted(doc_id)}))) % {num_folds} <=> {fold})"


def majority_vote_labels(labels: DataFrame, doc_id: str, label: str) -> DataFrame:
    """Return the majority ``label`` (0 or 1) per ``id``, ignoring nulls. Ties resolve to 1."""
    votes = labels.selectExpr(
        f"{quoted(doc_id)} AS id", f"double({quoted(label)}) AS vote"
    )
    return (
        votes.dropna()
        .groupBy("id")
        .agg(*aliased_columns(label="int(avg(vote) >= 0.5)"))
    )
