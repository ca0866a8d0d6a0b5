"""Detect license notices using templates with optional regions and wildcards.

Each template is compiled to a word-level automaton that matches only if all mandatory words appear
exactly and in order. Matching ignores ASCII case, punctuation and line breaks.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.batches import Columns, utf8, with_udf_columns
from landfall.llm.license_templates import MENTIONS, NOTICES

Templates = Iterable[tuple[str, str]]

_SCAN_SCHEMA = (
    "n_words bigint, licenses array<string>, score double, "
    "matches array<struct<label string, is_notice boolean, start bigint, end bigint>>"
)
# A match with this many literal words scores 0.5.
_SCORE_MIDPOINT_WORDS = 4

_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|<<\w+:\d+>>)")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII bytes, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """A template compiled to a nondeterministic finite automaton (NFA).

    State ``i`` advances on the word ``expects[i]``, or on any word if that is None.
    Epsilon transitions skip optional regions and unused wildcard positions.
    """

    def __init__(self, template: str):
        self.expects: list[bytes | None] = []
        self.mandatory: set[bytes] = set()
        epsilon_edges: dict[int, int] = {}
        open_regions: list[int] = []
        for i, part in enumerate(_MARKUP_PATTERN.split(template)):
            state = len(self.expects)
            if i % 2 == 0:
                words = split_words(part.encode())
                self.expects += words
                self.mandatory.update(() if open_regions else words)
            elif part == "[[":
                # A dedicated branch state distinguishes regions that open at the same word.
                open_regions.append(state)
                self.expects.append(b"")
            elif part == "]]":
                if not open_regions:
                    raise ValueError(
                        f"an optional region ends that never began: {template!r}"
                    )
                epsilon_edges[open_regions.pop()] = state
            else:
                self.expects += [None] * int(part.rstrip(">").partition(":")[2])
                epsilon_edges |= dict.fromkeys(
                    range(state, len(self.expects)), len(self.expects)
                )
        if open_regions or not self.mandatory:
            raise ValueError(
                f"a template needs mandatory words and closed regions: {template!r}"
            )

        self.final = len(self.expects)
        self.reachable = {self.final: {self.final}}
        for state in reversed(range(self.final)):
            closure = (
                self.reachable[state + 1] if self.expects[state] == b"" else {state}
            )
            self.reachable[state] = closure | self.reachable.get(
                epsilon_edges.get(state), set()
            )

    def find(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Return the start, end and literal word count of each greedy match."""
        start_words = {self.expects[state] for state in self.reachable[0]}
        # Partial matches by state, as (start position, negated literal word count).
        active: dict[int, tuple[int, int]] = {}
        matches: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if word in start_words or None in start_words:
                active = dict.fromkeys(self.reachable[0], (position, 0)) | active
            if active:
                active = self._advance(active, word)
                if accepted := active.pop(self.final, None):
                    matches[accepted[0]] = position + 1, -accepted[1]
        return ((start, *rest) for start, rest in matches.items())

    def _advance(
        self, active: dict[int, tuple[int, int]], word: bytes
    ) -> dict[int, tuple[int, int]]:
        next_active: dict[int, tuple[int, int]] = {}
        for state, (start, neg_literal_count) in active.items():
            expected = self.expects[state]
            if expected is None or expected == word:
                candidate = start, neg_literal_count - (expected is not None)
                for target in self.reachable[state + 1]:
                    next_active[target] = min(
                        candidate, next_active.get(target, candidate)
                    )
        return next_active


def scan_licenses(
    docs: DataFrame,
    notices: Templates = NOTICES,
    mentions: Templates = MENTIONS,
    text: str = "text",
) -> DataFrame:
    """Add columns describing the license notices and mentions in each text, without a shuffle.

    ``matches`` lists the matches in text order, with zero-based, end-exclusive word offsets;
    ``licenses`` holds their sorted distinct labels; ``score`` rises from 0 towards 1 with the
    highest literal word count of any match; ``n_words`` is the total word count.

    Null and empty texts have no words and no matches. Long texts are not truncated, duplicate rows
    are preserved, and empty input produces an empty result. Other columns are kept unless an
    output column has the same name.
    """
    automata = [
        (label, is_notice, Automaton(template))
        for is_notice, templates in ((True, notices), (False, mentions))
        for label, template in templates
    ]
    keywords = set().union(*(automaton.mandatory for _, _, automaton in automata))

    def scan_document(document: bytes) -> tuple:
        words = split_words(document)
        present_keywords = keywords.intersection(words)
        raw_matches = sorted(
            (*match, label, is_notice)
            for label, is_notice, automaton in automata
            if automaton.mandatory <= present_keywords
            for match in automaton.find(words)
        )
        matches = [
            (label, is_notice, start, end)
            for start, end, _, label, is_notice in raw_matches
        ]
        max_literals = max(
            (literal_count for _, _, literal_count, _, _ in raw_matches), default=0
        )
        labels = sorted({label for label, *_ in matches})
        return (
            len(words),
            labels,
            max_literals / (max_literals + _SCORE_MIDPOINT_WORDS),
            matches,
        )

    def scan_chunk(texts: pa.Array) -> Columns:
        return list(zip(*map(scan_document, texts.to_pylist()), strict=True))

    return with_udf_columns(docs, utf8(text), _SCAN_SCHEMA, scan_chunk)
