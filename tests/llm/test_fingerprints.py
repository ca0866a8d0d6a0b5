"""Tests for multiset hash fingerprints: equality, incremental updates and similarity."""

import re

import pytest

from landfall.functions.sql import literal
from landfall.llm import fingerprints
from landfall.llm.fingerprints import (
    fingerprint_documents,
    compute_fingerprint,
    tanimoto_similarity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
)
from tests.support.plans import explain_plan


def compute_fingerprints(spark, texts, **options):
    rows = collect_sorted_by_id(
        fingerprint_documents(make_docs(spark, texts), **options)
    )
    return [row["fingerprint"] for row in rows]


def lanes(fingerprint):
    return [int(digits, 16) for digits in re.findall(".{8}", fingerprint)]


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    equivalent_texts = ["one\ntwo\ntwo", "two\r\n\ntwo\none\n"]
    distinct_texts = [
        "one\ntwo",
        "one\none\ntwo",
        "one two\ntwo",
        "One\ntwo\ntwo",
        "one\n" * 65536,
        "",
    ]
    first, second, *others = compute_fingerprints(
        spark, equivalent_texts + distinct_texts
    )
    assert first == second and len({first, *others}) == 1 + len(distinct_texts)
    block_fingerprints = compute_fingerprints(
        spark, ["a\nb\n\nc", "c\n\na\nb", "b\na\n\nc"], separator="\n\n"
    )
    assert block_fingerprints[0] == block_fingerprints[1] != block_fingerprints[2]


def test_fingerprint_equals_sum_of_paragraph_fingerprints(spark):
    paragraphs = [f"paragraph {i % 30}" for i in range(40)]
    doc_lanes, *paragraph_lanes = map(
        lanes, compute_fingerprints(spark, ["\n".join(paragraphs), *paragraphs])
    )
    assert (
        doc_lanes == [sum(lane) % 2**32 for lane in zip(*paragraph_lanes)]
        and len(doc_lanes) == 64
    )


def test_fingerprint_updates_incrementally_without_original_text(spark):
    stored_df = fingerprint_documents(make_docs(spark, ["a\nb\nb"])).drop("text")
    inserted_df = stored_df.selectExpr(
        fingerprints.add_to_fingerprint("fingerprint", literal("c\nd"))
    )
    updated_df = inserted_df.toDF("it").selectExpr(
        fingerprints.subtract_from_fingerprint("it", "'b'")
    )
    assert list(updated_df.first()) == compute_fingerprints(spark, ["d\nc\nb\na"])


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    def make_text(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 60))

    docs = fingerprint_documents(
        make_docs(spark, [*map(make_text, (0, 6, 20, 60)), ""])
    )
    similarity_to_first = tanimoto_similarity(
        "fingerprint", compute_fingerprint(literal(make_text(0)))
    )
    edge_case_exprs = tanimoto_similarity(
        "fingerprint", "fingerprint"
    ), tanimoto_similarity("fingerprint", "string(NULL)")
    scores, self_scores, null_scores = zip(
        *docs.orderBy("doc_id")
        .selectExpr(similarity_to_first, *edge_case_exprs)
        .collect()
    )
    assert (
        scores == pytest.approx((1, 54 / 66, 40 / 80, 0, 0), abs=0.15)
        and scores[0] == 1
    )
    assert set(self_scores) == {1} and set(null_scores) == {None}


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    docs = make_docs(spark, ["a\nb", "b", None, "c"], source=["x", "x", "x", None])
    groups_df = fingerprints.fingerprint_groups(fingerprint_documents(docs), ["source"])
    expected_x, expected_null_source = compute_fingerprints(spark, ["b\nb\na", "c"])
    assert dict(groups_df.collect()) == {"x": expected_x, None: expected_null_source}


def test_fingerprints_edge_case_and_long_texts_without_truncation(spark):
    actual = compute_fingerprints(spark, [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + "."])
    assert actual[0] == actual[1] == "0" * 512
    assert len(set(actual)) == len({text or "" for text in EDGE_CASE_TEXTS}) + 2


def test_handles_edge_case_inputs_without_python_udfs_or_shuffle(spark):
    assert_handles_edge_case_inputs(spark, fingerprint_documents)
    plan = explain_plan(
        fingerprint_documents(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
