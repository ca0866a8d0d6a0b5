"""Tests comparing winnowing with a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re

import pytest

from landfall.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs,
    generate_words,
    with_conflicting_columns,
)
from tests.support.plans import configured, get_final_plan


def make_benchmark_items(spark, texts, ids=None):
    return make_docs(spark, texts, ids).toDF("item_id", "text")


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text, items, window):
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[n : n + width]) for n in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


def assert_matches_brute_force(spark, texts, items, window=13):
    rows = collect_sorted_by_id(
        find_contamination(
            make_docs(spark, texts), make_benchmark_items(spark, items), window=window
        )
    )
    for text, row in zip(texts, rows, strict=True):
        hit_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["item_ids"]) == brute_force_overlap(
            text, items, window
        )
        assert row["n_hit"] == len(hit_positions)
    return rows


def test_finds_every_shared_ngram_and_ignores_shorter_overlaps(spark):
    item_words = generate_words(60, "item")
    texts = [
        " ".join(
            ["begin"] * (start % 3)
            + item_words[start : start + length]
            + ["end"] * (start % 2)
        )
        for start in range(48)
        for length in (12, 13)
    ]
    rows = assert_matches_brute_force(spark, texts, [", ".join(item_words).upper()])
    assert [row["n_hit"] for row in rows] == [0, 13] * 48


@pytest.mark.parametrize("window", [13, 8, 1])
def test_handles_repetitive_texts_and_items_of_varying_length(spark, window):
    rng = random.Random(window)
    items = [" ".join(rng.choices("ab", k=length)) for length in [*range(4, 30)]]
    items += ["c", "c d", "d c a", "a " * 40, "", None, "?"]
    texts = [
        " ".join(rng.choices("abcd", [20, 20, 1, 1], k=length)) for length in range(120)
    ]
    assert_matches_brute_force(spark, [*texts, "a " * 100], items, window)


def test_searches_edge_case_and_long_texts_without_truncation(spark):
    items = [LONG_TEXT[-120:], "İstanbul ΟΔΟΣ", "οδος", "k 漢字かな", "THEY ll"]
    rows = assert_matches_brute_force(spark, [*EDGE_CASE_TEXTS, LONG_TEXT], items)
    assert rows[-1]["spans"][-1]["end"] == 300_000 and not rows[-1]["contaminated"]


def test_five_percent_contamination_threshold_applies_per_row(spark):
    texts = [
        "secret" + " x" * 19,
        "secret" + " x" * 19,
        "secret" + " x" * 20,
        "secret",
        None,
    ]
    docs = with_conflicting_columns(make_docs(spark, texts, [1, 1, 1, None, None]))
    items = with_conflicting_columns(
        make_benchmark_items(spark, ["secret"] * 4, [10, 9, 9, None])
    )
    actual = (
        find_contamination(docs, items)
        .select("n_words", "contaminated", "item_ids")
        .collect()
    )
    expected_hits = [(1, True), (20, True), (20, True), (21, False)]
    assert sorted(actual) == [
        (0, False, []),
        *((*row, ["10", "9"]) for row in expected_hits),
    ]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == [texts[2], None]


def test_empty_tables(spark):
    assert assert_matches_brute_force(spark, ["some words"], [])[0]["n_words"] == 2
    assert assert_matches_brute_force(spark, [], ["some words"]) == []


def test_broadcasts_only_the_prefilter_and_does_not_shuffle_text(spark):
    docs = spark.range(99).selectExpr("id AS doc_id", "repeat(id || ' ', 20) AS text")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            find_contamination(docs, docs.limit(3).toDF("item_id", "text"))
        )
    assert plan.count("BroadcastExchange") == 1 and not re.search(
        "Python|Arrow|Cartesian", plan
    )
    # Sharing a whole-stage codegen stage avoids copying a document's words for each exploded row.
    codegen_stage = re.search(r"(\*\(\d+\)) BroadcastHashJoin", plan)[1]
    assert f"{codegen_stage} Generate posexplode" in plan
