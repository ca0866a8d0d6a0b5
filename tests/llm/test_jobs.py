"""Tests checking jobs on sample tables against SQL, the tokenizers library or held-out labels."""

import os
import re
import zlib
from hashlib import sha256
from pathlib import Path
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from landfall.llm import expected, jobs
from landfall.llm.license_templates import MENTIONS
from landfall.llm.vocabulary import DEFAULT_FILE
from tests.llm.corpus import assert_matches_sql, collect_sorted_by_id
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])


def get_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [jobs.benchmark_contamination, jobs.near_copy_groups])
def test_job_matches_reference_sql(spark, sample_dir, job):
    sql = getattr(expected, job.__name__.upper())
    assert_matches_sql(job(spark, str(sample_dir)), sql, sample_dir)


def test_tokens_match_tokenizers_library(spark, sample_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    token_jobs = jobs.token_round_trip, jobs.token_counts
    results = (collect_sorted_by_id(job(spark, str(sample_dir))) for job in token_jobs)
    for doc, encoded_row, count_row in zip(docs, *results, strict=True):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        assert (
            encoded_row["ids_sha256"]
            == sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert encoded_row["decoded_sha256"] == sha256(doc["text"].encode()).hexdigest()
        assert encoded_row["n_tokens"] == count_row["n_tokens"] == len(ids)
        assert count_row["over_limit"] == (len(ids) > 1024)


def test_finds_all_occurrences_of_license_phrases(spark, sample_dir, docs):
    rows = collect_sorted_by_id(jobs.license_findings(spark, str(sample_dir)))
    for doc, row in zip(docs, rows, strict=True):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", doc["text"].encode().lower())
        normalized_text = f" {b' '.join(words).decode()} "
        matches = [
            (normalized_text.count(" ", 0, match.start()), label)
            for label, phrase in MENTIONS
            for match in re.finditer(f"(?= {phrase} )", normalized_text)
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(labels)
        assert set(labels) <= set(row["labels"].split(","))
    assert any("gpl-3" in row["labels"] for row in rows)


@pytest.mark.parametrize(
    ("job", "label", "folds", "held"),
    [(jobs.toxicity_scores, "toxic", 3, 1), (jobs.quality_scores, "quality", 4, 2)],
)
def test_predicts_held_out_labels(
    spark, sample_dir, docs, tmp_path, job, label, folds, held
):
    labels = read_rows(sample_dir, "labels")
    # Flip the held-out labels so that any leakage into training shows up as lower accuracy.
    input_labels = [
        row | {label: row[label] ^ (get_fold(row, folds) == held)} for row in labels
    ]
    rows = collect_sorted_by_id(
        job(spark, write_tables(tmp_path, documents=docs, labels=input_labels))
    )
    assert [row["held_out"] for row in rows] == [
        get_fold(doc, folds) == held for doc in docs
    ]
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    predictions = {row["doc_id"]: row["predicted"] for row in rows if row["held_out"]}
    for value in (0, 1):
        ids = {row["doc_id"] for row in labels if row[label] == value} & set(
            predictions
        )
        assert mean(predictions[doc_id] == value for doc_id in ids) > 0.85


def test_predicts_held_out_languages(spark, docs, tmp_path):
    masked_docs = [
        doc | {"lang": doc["lang"] if get_fold(doc, 5) else "hidden"} for doc in docs
    ]
    rows = collect_sorted_by_id(
        jobs.document_languages(spark, write_tables(tmp_path, documents=masked_docs))
    )
    assert [row["held_out"] for row in rows] == [get_fold(doc, 5) == 0 for doc in docs]
    pairs = [
        (row["lang_pred"], doc["lang"])
        for row, doc in zip(rows, docs)
        if row["held_out"]
    ]
    assert (
        mean(predicted_lang == true_lang for predicted_lang, true_lang in pairs) > 0.98
    )
