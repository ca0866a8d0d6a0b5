"""Tests for license templates and their automata. Notices and copyright holders are synthetic."""

import random
import re

import pytest

from landfall.llm.license_templates import NOTICES
from landfall.llm.licenses import Automaton, scan_licenses, split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_handles_edge_case_inputs,
    collect_sorted_by_id,
    make_docs,
)


def matches(template, text):
    return [
        (start, end)
        for start, end, _ in Automaton(template).find(split_words(text.encode()))
    ]


def random_region(rng, depth=0):
    """Return random template markup and an equivalent regex that treats each word as one letter."""
    markup, pattern = [], ""
    kinds = rng.choices(
        ["word", "any", "optional"], [4, 1, 2 - depth], k=rng.randint(1, 3)
    )
    for kind in kinds:
        if kind == "word":
            markup_part = regex_part = rng.choice("abc")
        elif kind == "any":
            max_words = rng.randint(1, 2)
            markup_part = f"<<name:{max_words}>>"
            regex_part = f".{{0,{max_words}}}"
        else:
            markup_part, regex_part = random_region(rng, depth + 1)
            markup_part = f"[[{markup_part}]]"
            regex_part = f"(?:{regex_part})?"
        markup.append(markup_part)
        pattern += regex_part
    return " ".join(markup), pattern


def test_automaton_covers_same_words_as_equivalent_regex():
    rng = random.Random(1)
    for _ in range(400):
        (prefix, prefix_regex), (suffix, suffix_regex) = random_region(
            rng
        ), random_region(rng)
        text, pattern = "".join(rng.choices("abcd", k=14)), re.compile(
            f"{prefix_regex}a{suffix_regex}"
        )
        expected = [
            (a, b) for b in range(15) for a in range(b) if pattern.fullmatch(text[a:b])
        ]
        actual = matches(f"{prefix} a {suffix}", " ".join(text))
        assert set(actual) <= set(expected)
        assert {n for s in actual for n in range(*s)} == {
            n for s in expected for n in range(*s)
        }


def test_optional_region_rejects_partial_matches():
    template = "free [[of any charge]] to <<who:2>> forever"
    assert matches(template, "so FREE, to\nforever") == [(1, 4)]
    assert matches(template, "free of any charge to you all forever") == [(0, 8)]
    assert matches(template, "free of charge to you forever") == []
    assert matches(template, "free to one two three forever") == []


@pytest.mark.parametrize(
    "template", ["[[only optional]] <<any:2>>", "a [[b", "a ]] b", ""]
)
def test_rejects_invalid_template(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_detects_each_notice_unless_required_text_differs(spark):
    def fill_placeholders(template):
        return re.sub(r"<<.*?>>", "Acme", template)

    full_notices = [
        re.sub(r"\[\[|\]\]", " ", fill_placeholders(template))
        for _, template in NOTICES
    ]
    minimal_notices = [
        re.sub(r"(?s)\[\[.*?\]\]", " ", fill_placeholders(template))
        for _, template in NOTICES
    ]
    altered_notices = [
        re.sub(r"(\w+\W*)\Z", r" not \1", text) for text in minimal_notices
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            make_docs(spark, full_notices + minimal_notices + altered_notices),
            mentions=(),
        )
    )
    labels = [[label] for label, _ in NOTICES]
    assert [row["licenses"] for row in rows] == labels + labels + [[]] * len(NOTICES)


def test_scans_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC BY-NCé, under the MIT Licenses",
        f"{LONG_TEXT} cc_by/NC CC-BY-NC",
    ]
    *unmatched_rows, long_text_row = collect_sorted_by_id(
        scan_licenses(make_docs(spark, texts))
    )
    for row in unmatched_rows:
        words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", row["text"] or "")
        assert (row["n_words"], row["matches"], row["score"]) == (len(words), [], 0)
    assert [match["start"] for match in long_text_row["matches"]] == [300_000, 300_003]
    assert long_text_row["licenses"] == ["cc-by-nc"] and 0 < long_text_row["score"] < 1


def test_handles_edge_case_inputs(spark):
    assert_handles_edge_case_inputs(spark, scan_licenses)
