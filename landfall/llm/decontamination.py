"""Find benchmark passages in training documents by winnowing, using Spark built-in functions.

Both sides hash their word n-grams and keep the minimum hash of each sliding window, so every
shared passage at least a window long has a fingerprint in common (Schleimer, Wilkerson and Aiken,
2003). The fingerprints are joined, and each candidate is extended word by word in both directions.
Matches are verified against the words, so hash collisions do not affect the result.

Documents are scanned once and never shuffled in full: only the context around candidates is.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import Sql, let, aliased_columns, quoted, struct
from landfall.llm.batches import text_or_empty
from landfall.llm.scratch import ScratchDir
from landfall.operators.evaluation import evaluate_once, with_columns

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PCT = 5

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The bitmap prefilter sets one bit per fingerprint, in at most this many 64-bit rows.
_BITMAP_ROWS = 2**20
_BITMAP_ROW_INDEX = f"shiftright(fingerprint, 6) & {_BITMAP_ROWS - 1}"
_BITMAP_MASK = "shiftleft(1L, int(fingerprint & 63))"


def _extract_words(text: str) -> Sql:
    lowercased = (
        f"translate({text_or_empty(text)}, '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, r'{_WORD_PATTERN}', 0)"


def _ngram_hashes(n: int) -> Sql:
    """Hash each word n-gram by combining the hashes of its halves. ``n`` must be a power of two."""
    if n == 1:
        return "transform(words, _word -> xxhash64(_word))"
    half = n // 2
    ngram_count = f"greatest(size(_halves) - {half}, 0)"
    first = f"slice(_halves, 1, {ngram_count})"
    second = f"slice(_halves, {half + 1}, {ngram_count})"
    pair_hashes = (
        f"zip_with({first}, {second}, (_first, _second) -> xxhash64(_first, _second))"
    )
    return let("_halves", "words" if half == 1 else _ngram_hashes(half), pair_hashes)


def _winnow(texts: DataFrame, min_match_lengths: dict[int, int]) -> DataFrame:
    """Return a row per ``gram`` size and ``place``, flagging if its ``fingerprint`` is ``selected``.

    A fingerprint is selected if it is the rightmost minimum hash of some window, i.e. if enough
    consecutive neighbours are greater. ``min_match_lengths`` maps each n-gram size to the length
    of the shortest passage it must be guaranteed to detect.
    """
    ngram_structs = (
        struct(gram=str(n), rivals=str(length - n), hashes=_ngram_hashes(n))
        for n, length in min_match_lengths.items()
    )
    max_distance = max(1, *(length - n for n, length in min_match_lengths.items()))

    def count_greater_neighbours(sign: str, comparison: str) -> Sql:
        when_clauses = (
            f"WHEN (get(hashes, place {sign} {count + 1}) {comparison} fingerprint) IS NOT TRUE "
            f"THEN {count}"
            for count in range(max_distance)
        )
        return f"CASE {' '.join(when_clauses)} ELSE {max_distance} END"

    return (
        texts.selectExpr("*", f"inline(array({', '.join(ngram_structs)}))")
        .selectExpr("*", "posexplode_outer(hashes) AS (place, fingerprint)")
        .selectExpr(
            "*",
            f"{count_greater_neighbours('-', '>=')} + {count_greater_neighbours('+', '>')} >= rivals AS selected",
        )
    )


def _context_words(window: int) -> Sql:
    """Return the words of all windows containing the n-gram at ``place``, backward and forward."""
    max_length = f"least({window}, 2 * gram - 1)"
    lookback = f"least(place, {max_length} - gram)"
    return struct(
        before=f"reverse(slice(words, place - {lookback} + 1, {lookback}))",
        onward=f"slice(words, place + 1, {max_length})",
    )


def _match_length(direction: str) -> Sql:
    """Count the consecutive words that match between a document and an item in ``direction``."""
    word_matches = f"zip_with(around.{direction}, in_item.{direction}, (_a, _b) -> (_a = _b) IS TRUE)"
    return f"int(array_position({word_matches} || array(false), false)) - 1"


def _build_benchmark_index(
    benchmark: DataFrame, item_id: str, text: str, window: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the items' fingerprint index and the minimum match length per n-gram size in use.

    Each item uses the largest n-gram that fits its window, so a few very short items don't
    reduce candidate precision for the others.
    """
    ngram_sizes = [2**power for power in reversed(range(window.bit_length()))]
    items = benchmark.selectExpr(
        f"string({quoted(item_id)}) AS item", f"{quoted(text)} AS text"
    )
    items = evaluate_once(items, words=_extract_words("text")).filter("size(words) > 0")
    when_clauses = " ".join(
        f"WHEN size(words) >= {size} THEN {size}" for size in ngram_sizes
    )
    items = items.selectExpr(
        "item",
        "words",
        f"least(size(words), {window}) AS needed",
        f"CASE {when_clauses} END AS fitting",
    )
    min_match_lengths = dict(items.groupBy("fitting").min("needed").collect()) or {
        ngram_sizes[0]: window
    }
    index = _winnow(items, min_match_lengths).filter("selected AND gram = fitting")
    index = index.selectExpr(
        "fingerprint", "item", "needed", f"{_context_words(window)} AS in_item"
    )
    return index.distinct(), min_match_lengths


def _consecutive_runs(positions: Sql) -> Sql:
    """Collapse sorted distinct positions into contiguous ``[start, end)`` ranges."""
    starts = (
        f"filter({positions}, (_p, _at) -> NOT get({positions}, _at - 1) <=> _p - 1)"
    )
    inclusive_ends = (
        f"filter({positions}, (_p, _at) -> NOT get({positions}, _at + 1) <=> _p + 1)"
    )
    return f"zip_with({starts}, {inclusive_ends}, (_a, _z) -> {struct(start='_a', end='_z + 1')})"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PCT,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Find the word spans in each document that match a window of any benchmark item.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Words are
    runs of ASCII letters, digits and non-ASCII characters; ASCII case is ignored. The result has
    the id, ``n_words``, ``n_hit``, the matched ``spans`` as zero-based word offsets, ``item_ids``
    sorted as strings, ``text_hash``, and ``contaminated`` (at least ``percent`` of words match).

    Null and empty texts have no words, and texts are never truncated. Each input row gives one
    output row based on its own text, even if its id is null or duplicated. Items sharing an id
    are listed once; an item with a null id matches but isn't listed. An empty benchmark matches
    nothing, empty input gives empty output, and other columns are ignored.
    """
    index, min_match_lengths = _build_benchmark_index(benchmark, item_id, text, window)
    bitmap = index.groupBy(*aliased_columns(sieve_row=_BITMAP_ROW_INDEX)).agg(
        *aliased_columns(bits=f"bit_or({_BITMAP_MASK})")
    )

    texts = docs.selectExpr(
        f"{quoted(doc_id)} AS id", f"string({quoted(text)}) AS text"
    )
    texts = evaluate_once(
        texts, text_hash="xxhash64(text)", words=_extract_words("text")
    ).drop("text")
    is_candidate = f"selected AND ((bits & {_BITMAP_MASK}) != 0) IS TRUE"
    # Always keep one row per document so that its word count reaches the result.
    is_first = f"gram = {max(min_match_lengths)} AND coalesce(place, 0) = 0"
    candidates = (
        _winnow(texts, min_match_lengths)
        .filter(f"selected OR {is_first}")
        .join(F.broadcast(bitmap), F.expr(f"sieve_row = ({_BITMAP_ROW_INDEX})"), "left")
        .filter(f"{is_candidate} OR {is_first}")
        .selectExpr(
            "id",
            "text_hash",
            "bigint(size(words)) AS n_words",
            "place",
            f"{is_first} AS is_first",
            "fingerprint",
            f"IF({is_candidate}, {_context_words(window)}, NULL) AS around",
        )
        # Deduplicate rows, keeping a count so that the duplicates can be restored later.
        .groupBy(
            "id", "text_hash", "n_words", "place", "is_first", "fingerprint", "around"
        )
        .agg(*aliased_columns(copies="count(*)"))
    )
    # Many documents share a prefix, so salt the join key of non-candidate first rows to avoid skew.
    salted_key = "IF(around IS NULL, xxhash64(id, text_hash), fingerprint)"
    candidates = with_columns(candidates, fingerprint=salted_key)

    extended = evaluate_once(
        candidates.join(index, "fingerprint", "left"),
        start=f"place - ({_match_length('before')})",
        stop=f"place + ({_match_length('onward')})",
    )
    match_filter = "FILTER (WHERE stop - start >= needed)"
    doc_matches = extended.groupBy("id", "text_hash", "n_words").agg(
        *aliased_columns(
            copies="max(copies) FILTER (WHERE is_first)",
            hits=f"collect_set(struct(start, stop)) {match_filter}",
            item_ids=f"array_sort(collect_set(item) {match_filter})",
        )
    )
    positions = "flatten(transform(hits, _hit -> sequence(_hit.start, _hit.stop - 1)))"
    doc_matches = evaluate_once(
        doc_matches, places=f"sort_array(array_distinct({positions}))"
    )
    return doc_matches.selectExpr("*", "explode(sequence(1, copies))").selectExpr(
        f"id AS {quoted(doc_id)}",
        "n_words",
        "bigint(size(places)) AS n_hit",
        f"{_consecutive_runs('places')} AS spans",
        "item_ids",
        "text_hash",
        f"size(places) > 0 AND 100L * size(places) >= {percent} * n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags with ``options``, keeping all columns."""
    report = find_contamination(docs, benchmark, doc_id=doc_id, text=text, **options)
    keys = (
        report.filter("contaminated")
        .select(quoted(doc_id), "text_hash")
        .toDF("id", "text_hash")
    )
    # Materialize the keys so Spark knows their size. If small, a broadcast avoids shuffling the texts.
    keys = ScratchDir(docs.sparkSession, "decontamination").keep(keys)
    same_text = F.xxhash64(docs[quoted(text)].cast("string")) == keys["text_hash"]
    return docs.join(
        keys, docs[quoted(doc_id)].eqNullSafe(keys["id"]) & same_text, "left_anti"
    )
