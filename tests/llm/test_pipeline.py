"""Tests for the corpus pipeline, using sample documents mixed with synthetic test cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from landfall.llm.scratch import ScratchDir
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support.tables import read_rows


def reverse_inner_words(text):
    """Reverse each line's inner words so the text still scores as prose but is not a duplicate."""
    lines = map(str.split, text.split("\n"))
    return "\n".join(
        " ".join(words[:1] + words[-2:0:-1] + words[1:][-1:]) for words in lines
    )


def write_corpus(data_dir, sample_dir, docs):
    schema = pq.read_schema(sample_dir / "documents.parquet")
    schema = pa.schema(
        [*schema, *((name, pa.string()) for name in CONFLICTING_COLUMN_NAMES)]
    )
    pq.write_table(pa.Table.from_pylist(docs, schema), data_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(sample_dir / name), data_dir / name)
    return str(data_dir)


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, tmp_path_factory):
    """Return the synthetic rows remaining after each stage. ``source`` holds the test case name."""
    docs = read_rows(sample_dir, "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    prose = [
        doc["text"]
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["lang"] == "en"
    ]
    unique_texts = [
        reverse_inner_words(text) for text in prose if 1500 < len(text) < 2500
    ]
    benchmark_text = max(
        (row["text"] for row in read_rows(sample_dir, "benchmark")), key=len
    )
    synthetic_cases = [
        (-9, "clean", unique_texts[0]),
        (-9, "clean", unique_texts[0]),
        (-8, "near copy", f"{unique_texts[0]} And the."),
        (-7, "leaked", f"{unique_texts[1]}\n{benchmark_text}"),
        (-6, "junk", "!! ".join(unique_texts[2].upper().split())),
        (-5, "no letters", "12 34"),
        (-4, "other script", "Это не один из тех языков."),
        (-3, "null", None),
        (-2, "empty", ""),
        (-1, "long", "\n".join(unique_texts[4:])),
        (None, "no id", unique_texts[3]),
    ]
    docs += [
        {"doc_id": doc_id, "source": name, "text": text}
        for doc_id, name, text in synthetic_cases
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), sample_dir, docs)

    rows_by_stage = {}
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    with ScratchDir(spark, "test") as scratch:
        for name, stage in corpus_pipeline.STAGES:
            df = scratch.keep(stage(spark, df, data_dir))
            rows_by_stage[name] = df.filter("doc_id < 0 OR doc_id IS NULL").collect()
    return rows_by_stage


def test_each_filter_drops_expected_rows_and_preserves_columns(outcomes):
    retained = ["clean", "long", "no id"]
    assert {
        name: sorted(row.source for row in outcomes[name])
        for name in list(outcomes)[:-1]
    } == {
        "language_id": sorted([*retained, "leaked", "clean", "near copy", "junk"]),
        "quality_classifier": sorted([*retained, "leaked", "clean", "near copy"]),
        "ngram_jaccard_join": sorted([*retained, "leaked"]),
        "benchmark_decontamination": retained,
    }
    columns = list(outcomes["benchmark_decontamination"][0].asDict())
    assert columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
    ]


def test_retained_documents_are_tokenized_losslessly(outcomes):
    rows = outcomes["bpe_encoding"]
    assert {row.doc_id for row in rows} == {-9, -1, None}
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, sample_dir, [])).collect()
        == []
    )
