"""Shared test corpora and assertion helpers. All texts are synthetic."""

import random
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import Rows, assert_same_rows, rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?! 12 --",
    "x",
    "It's  they'LL 've a b\x00c\x1cd\x85e  \n\n f ",
    "İSTANBUL ΟΔΟΣ Straße é K 漢字かな 😀👩‍👩‍👧 ﻿�",
    "a<|endoftext|><|endoftext|> b <|endoftext",
    "aaaaaaaaaaaaaaaaaaaaa" * 50 + " " * 999 + "=" * 777,
    "same words again",
    "same words again",
]
LONG_TEXT = " ".join(
    f"w{n % 977}x{n % 13}" + "\n" * (n % 50 == 0) for n in range(300_000)
)

# Column names that may collide with the operators' internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key words place fingerprint score Spans n_tokens n_words token_ids label lang_pred "
    "component_id text_hash whole parts pieces start _ a.b"
).split()


def generate_words(
    count: int, seed: object, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def make_docs(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs start at 0 by default."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> Rows:
    return sorted(rows_of(df), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def assert_handles_edge_case_inputs(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame]
) -> None:
    """Check a column-adding operator on empty input, duplicates, null IDs and extra columns."""
    docs = make_docs(spark, ["some words here", "some words here", None], [1, 1, None])
    baseline_df = operator(docs)
    rows = collect_sorted_by_id(baseline_df)
    assert [row["doc_id"] for row in rows] == [1, 1, None] and rows[0] == rows[1]
    assert operator(docs.filter("length(text) < 0")).collect() == []

    output_columns = set(map(str.lower, baseline_df.columns))
    passthrough = {
        name: "mine"
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in output_columns
    }
    assert collect_sorted_by_id(operator(with_conflicting_columns(docs))) == [
        row | passthrough for row in rows
    ]


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path) -> None:
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in ("documents", "benchmark", "conversations"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = pa.table(conn.sql(sql))
    assert_same_rows(rows_of(actual_df), expected.to_pylist())
