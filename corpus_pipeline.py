"""Corpus pipeline: language ID, quality filtering, deduplication, decontamination, tokenization.

Each stage reads the previous stage's output and trains only on that data. The four filter stages
pass all input columns through unchanged, regardless of name. Empty input produces empty output,
long texts are never truncated, and nulls in columns that a stage doesn't use have no effect.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.cli import main
from landfall.llm.batches import with_small_batches
from landfall.llm.bpe import round_trip
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.jaccard import drop_near_duplicates
from landfall.llm.language import filter_known_languages, train_language_model
from landfall.llm.quality import filter_by_quality, train_quality_model
from landfall.llm.stages import resume_stages, run_stages
from landfall.llm.tables import read_corpus_table
from landfall.llm.vocabulary import load_vocabulary


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicates are kept.
    """
    return filter_known_languages(with_small_batches(docs), train_language_model(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents, using a classifier trained on ``labels``.

    Documents equally likely to be good or bad are kept, as are duplicates. If no document is
    labeled, only null and blank texts are dropped.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(with_small_batches(docs), model)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ``doc_id`` in each group.

    Texts with no words are not treated as duplicates, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps with ``benchmark`` passages.

    Null and empty texts are kept, and duplicate rows are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores its text.

    Null and empty texts produce no tokens. Duplicates are kept, and other columns are dropped.
    """
    return round_trip(with_small_batches(docs), load_vocabulary()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES = [
    ("language_id", in_known_language),
    ("quality_classifier", of_good_quality),
    ("ngram_jaccard_join", without_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("bpe_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on a directory of documents, writing intermediate results as Parquet.

    If a shared ``work_dir`` is given, stage outputs persist there and an interrupted run resumes
    after the last completed stage.
    """
    if work_dir:
        return resume_stages(spark, STAGES, sf_dir, work_dir)
    return run_stages(spark, STAGES, sf_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
