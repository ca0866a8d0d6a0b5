"""A homomorphic multiset hash of a text's paragraphs, using Spark built-in functions.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the hex-encoded sum of those
vectors modulo 2^32. It therefore ignores paragraph order but not multiplicity, and can be updated
incrementally when a paragraph is inserted or deleted. The lanes are small and zero-centred, so the
sum is also a random projection: similar texts have similar fingerprints.

Accidental collisions are negligible, but the hash is not secure against deliberate ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.sql import Sql, let, literal, quoted, struct
from landfall.llm.batches import text_or_empty, with_struct_fields

LINE_BREAK_PATTERN = r"\r?\n"
LANES = 64

_LANES_PER_HASH = 8
_HEX_DIGITS_PER_LANE = 8
_MODULUS = 16**_HEX_DIGITS_PER_LANE


def _encode_lanes(lanes: Sql) -> Sql:
    digits = f"lpad(hex(pmod(_lane, {_MODULUS})), {_HEX_DIGITS_PER_LANE}, '0')"
    return f"lower(array_join(transform({lanes}, _lane -> {digits}), ''))"


def _decode_lanes(fingerprint: Sql) -> Sql:
    """Decode a hex fingerprint into signed integer lanes."""
    unsigned = f"bigint(conv(substring(_hex, _at * {_HEX_DIGITS_PER_LANE} + 1, {_HEX_DIGITS_PER_LANE}), 16, 10))"
    signed = f"({unsigned} + {_MODULUS // 2}) % {_MODULUS} - {_MODULUS // 2}"
    lanes = f"transform(sequence(0, {LANES - 1}), _at -> {signed})"
    return let("_hex", f"binary({fingerprint})", f"IF(_hex IS NULL, NULL, {lanes})")


def compute_fingerprint(text: Sql, separator: str = LINE_BREAK_PATTERN) -> Sql:
    """Split ``text`` on the ``separator`` regex and fingerprint its non-empty paragraphs."""
    paragraphs = f"array_remove(split(coalesce({text}, ''), {literal(separator)}), '')"
    # Each hash byte becomes one lane, mapped to an odd integer in [-255, 255].
    byte_sum = "aggregate(_hashes, 0L, (_sum, _hash) -> _sum + (shiftright(_hash, _bit) & 255))"
    seed_lanes = let(
        "_hashes",
        "transform(_paragraphs, _paragraph -> xxhash64(_seed, _paragraph))",
        f"transform(sequence(0, 56, 8), _bit -> 2 * {byte_sum} - 255L * size(_hashes))",
    )
    seeds = f"sequence(1, {LANES // _LANES_PER_HASH})"
    lanes = f"flatten(transform({seeds}, _seed -> {seed_lanes}))"
    return _encode_lanes(let("_paragraphs", paragraphs, lanes))


def _combine_fingerprints(left: Sql, sign: str, right: Sql) -> Sql:
    return _encode_lanes(
        f"zip_with({_decode_lanes(left)}, {_decode_lanes(right)}, (_a, _b) -> _a {sign} _b)"
    )


def add_to_fingerprint(
    fingerprint: Sql, text: Sql, separator: str = LINE_BREAK_PATTERN
) -> Sql:
    """Return a document's fingerprint after adding the paragraphs of ``text``."""
    return _combine_fingerprints(fingerprint, "+", compute_fingerprint(text, separator))


def subtract_from_fingerprint(
    fingerprint: Sql, text: Sql, separator: str = LINE_BREAK_PATTERN
) -> Sql:
    """Return a document's fingerprint after removing the paragraphs of ``text``."""
    return _combine_fingerprints(fingerprint, "-", compute_fingerprint(text, separator))


def tanimoto_similarity(left: Sql, right: Sql) -> Sql:
    """Return the Tanimoto coefficient of two fingerprints in [0, 1], or null if either is null.

    Equal fingerprints score 1. Otherwise the score estimates the Jaccard similarity of the
    paragraphs with an error of about 0.07.
    """

    def sum_over_lanes(term: Sql) -> Sql:
        return f"aggregate(zip_with(_x, _y, (_a, _b) -> {term}), 0D, (_sum, _one) -> _sum + _one)"

    similarity = "CASE WHEN _gap = 0 THEN 1D WHEN _dot <= 0 THEN 0D ELSE _dot / (_dot + _gap) END"
    similarity = let(
        "_dot",
        sum_over_lanes("double(_a) * _b"),
        let("_gap", sum_over_lanes("pow(_a - _b, 2)"), similarity),
    )
    return let("_x", _decode_lanes(left), let("_y", _decode_lanes(right), similarity))


def fingerprint_documents(
    docs: DataFrame,
    text: str = "text",
    output: str = "fingerprint",
    separator: str = LINE_BREAK_PATTERN,
) -> DataFrame:
    """Add a column with each text's fingerprint, without a shuffle.

    Null and empty texts get the all-zero fingerprint, and texts are never truncated. Duplicate
    rows are preserved and empty input gives empty output. Other columns pass through, except
    that an existing ``output`` column is replaced.
    """
    fingerprint = compute_fingerprint(text_or_empty(text), separator)
    return with_struct_fields(docs, F.expr(struct(**{output: fingerprint})))


def fingerprint_groups(
    df: DataFrame, keys: Sequence[str], fingerprint: str = "fingerprint"
) -> DataFrame:
    """Aggregate document fingerprints into one per group, such as a source or a snapshot.

    Uses map-side partial aggregation, so groups may be of any size. Null fingerprints are treated
    as empty, and null keys form their own group.
    """
    key = F.struct(*map(quoted, keys)).alias("key")
    lanes = F.posexplode(
        F.expr(
            _decode_lanes(
                f"coalesce({quoted(fingerprint)}, {compute_fingerprint("''")})"
            )
        )
    )
    lane_sums = (
        df.select(key, lanes.alias("place", "lane"))
        .groupBy("key", "place")
        .agg(F.expr(f"bigint(sum(CAST(lane AS decimal(20))) % {_MODULUS}) AS lane"))
    )
    fingerprint_expr = _encode_lanes(
        "array_sort(collect_list(struct(place, lane))).lane"
    )
    group_fingerprints = lane_sums.groupBy("key").agg(
        F.expr(fingerprint_expr).alias("whole")
    )
    return group_fingerprints.select("key.*", F.col("whole").alias(fingerprint))
