"""Jobs that run each operator on the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.sql import Sql
from landfall.llm.bpe import round_trip
from landfall.llm.decontamination import find_contamination
from landfall.llm.jaccard import similarity_components
from landfall.llm.labels import in_fold
from landfall.llm.language import identify_language, train_language_model
from landfall.llm.licenses import scan_licenses
from landfall.llm.quality import train_quality_model, score_quality
from landfall.llm.tables import read_corpus_table, documents
from landfall.llm.token_counts import count_tokens
from landfall.llm.toxicity import TOXIC_SCORE, train_toxicity_model, score_toxicity
from landfall.llm.vocabulary import load_vocabulary

QUALITY_THRESHOLD = 0.7


def _select_predictions(
    scored: DataFrame, held_out: Sql, threshold: float
) -> DataFrame:
    prediction_expr = f"int(score >= {threshold}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{held_out} AS held_out", "score", prediction_expr
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return _select_predictions(score_toxicity(docs, model), held_out, TOXIC_SCORE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a quarter of the labels for evaluation."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = documents(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_language(
        docs, train_language_model(docs.filter(f"NOT {held_out}"))
    )
    return predictions.selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return similarity_components(documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license mentions (base labels) and license notices in each document."""
    scanned = scan_licenses(documents(spark, data_dir).select("doc_id", "text"))
    return scanned.selectExpr(
        "*", "filter(matches, _m -> NOT _m.is_notice) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "score",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return round_trip(
        documents(spark, data_dir), load_vocabulary(tokenizer_file)
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context length ``limit``."""
    counts = count_tokens(documents(spark, data_dir), load_vocabulary(tokenizer_file))
    return counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit"
    )
