"""Test the generic operators against brute-force results and on skewed data.

In the skewed dataset, a third of the rows share one key.
"""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from landfall.operators import joins, quality, reshape, sequences
from landfall.operators.evaluation import cached, run_concurrently
from landfall.operators.ranking import top_rows
from landfall.schemas import BIGINT, TEXT, build_schema
from tests.support.plans import configured, get_final_plan

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    with configured(spark, FORCE_SHUFFLE_CONFIG):
        yield spark.range(30000, numPartitions=8).selectExpr(
            "IF(id % 3 = 0, 0, id % 1000) AS key",
            "timestampadd(SECOND, id * 20, TIMESTAMP_NTZ '2025-01-01') AS time",
            "id",
        )


def max_partition_fraction(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_lag_and_lead_match_python_sort(spark):
    rng = random.Random(3)
    start = datetime(2025, 1, 1)
    offsets = {"dense": rng.sample(range(4000), 600), "single": [5]}
    offsets |= {
        "sparse": rng.sample(range(10**7), 40),
        "edges": [0, 599, 600, 1200, 1201],
    }
    offsets |= {"burst": [3597 + step / 50 for step in rng.sample(range(300), 60)]}
    times = {
        key: [start + timedelta(seconds=s) for s in sorted(secs)]
        for key, secs in offsets.items()
    }
    df = spark.createDataFrame(
        [(key, time) for key in times for time in times[key]],
        "key string, time timestamp_ntz",
    )
    lag_lead_df = sequences.with_next(
        sequences.with_previous(df, ["key"], "time"), ["key"], "time"
    )
    actual = lag_lead_df.selectExpr(
        "key", "previous.time", "time", "next.time"
    ).collect()
    assert set(map(tuple, actual)) == {
        (key, *triple)
        for key, sorted_times in times.items()
        for triple in zip(
            [None, *sorted_times], sorted_times, [*sorted_times[1:], None]
        )
    }


def test_lag_distributes_hot_key_across_partitions(skewed):
    assert (
        max_partition_fraction(sequences.with_previous(skewed, ["key"], "time")) < 0.15
    )


def test_lag_distributes_hot_key_burst_across_partitions(skewed):
    burst_time_expr = (
        "timestampadd(MILLISECOND, id * 10, TIMESTAMP_NTZ '2025-01-01') AS time"
    )
    burst_df = skewed.selectExpr("key", "id", burst_time_expr)
    lag_df = sequences.with_previous(burst_df, ["key"], "time", ["id"])
    assert max_partition_fraction(lag_df) < 0.15
    ids, previous_ids = zip(
        *sorted(lag_df.filter("key = 0").select("id", "previous.id").collect())
    )
    assert previous_ids == (None, *ids[:-1])


def test_exact_median_matches_python(spark):
    rng, groups = random.Random(5), defaultdict(list)
    samplers = [
        lambda: rng.uniform(-50, 50),
        lambda: float(rng.randrange(3)),
        lambda: 60 + rng.random() / 1000,
        lambda: 10 ** rng.uniform(-9, 9),
    ]
    for key in range(60):
        groups[key] = [
            samplers[key % 4]() for _ in range(1000 if key < 4 else key // 4)
        ]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame(rows, "key int, value double")
    actual = sequences.median_and_maximum(df, ["key"], "value").collect()
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert {row.key: row.median for row in actual} == pytest.approx(expected, rel=1e-12)
    assert all(row.maximum == max(groups[row.key]) for row in actual)


def test_skew_join_is_optimized_when_next_step_groups_by_join_key(spark, skewed):
    lookup_df = spark.range(500).selectExpr("id % 250 AS key")
    matched_df = joins.semi_join(skewed, lookup_df, ["key"]).dropDuplicates(
        ["key", "id"]
    )
    assert "skew=true" in get_final_plan(matched_df)
    assert matched_df.count() == skewed.filter("key < 250").count()
    assert (
        joins.anti_join(skewed, lookup_df, ["key"]).count()
        == skewed.count() - matched_df.count()
    )


def test_top_rows_applies_limit_before_shuffle(skewed):
    top_df = top_rows(skewed, ["time DESC"], 2, per=["key"])
    assert "2, Partial" in get_final_plan(top_df)
    assert [row.id for row in top_df.filter("key = 0").orderBy("place").collect()] == [
        29997,
        29994,
    ]
    assert "TakeOrderedAndProject" in get_final_plan(top_rows(skewed, ["time DESC"], 2))


def test_pivot_map_assigns_unique_column_name_to_each_key(spark):
    edge_cases = {
        "A": "2",
        "b": None,
        "id": "3",
        "_id": "4",
        "": "5",
        "a~2": "6",
        "x.`y`": "7",
    }
    maps = {1: {"a": "1", **edge_cases}, 2: {"a": "8", "b": "9"}, 3: {}}
    df = spark.createDataFrame(maps.items(), "id int, entries map<string, string>")
    wide_df = reshape.pivot_map(
        df, "entries", reshape.evolve_columns(df, "entries", known=["a"])
    )
    columns = ["a", "~2", "A~2", "_id~2", "a~2~2", "b", "id", "x.`y`"]
    assert reshape.get_pivoted_columns(wide_df.schema) == columns
    assert reshape.evolve_columns(df, "entries", columns) == columns
    expected = {
        (key, *entry) for key, entries in maps.items() for entry in entries.items()
    }
    assert set(map(tuple, reshape.cells(wide_df).collect())) == expected


def test_validation_rejects_schema_mismatches_and_nulls(spark):
    df = spark.sql("SELECT 1 AS id, string(NULL) AS name, 2 AS more")
    target_schema = build_schema(id=BIGINT, name=TEXT, city=TEXT)
    differences = quality.diff_schemas(df.schema, target_schema)
    assert differences == {"id": "type_differs", "city": "missing", "more": "extra"}
    with pytest.raises(quality.SchemaMismatchError, match="city"):
        quality.require_schema(df, target_schema)
    with pytest.raises(quality.SchemaMismatchError, match="name"):
        quality.require_non_null(df, "id", "name")


def test_cached_leaves_config_unchanged_and_unpersists_on_error(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useMemory
        run_concurrently(spark, df.count, lambda: 1 / 0)
    assert not df.storageLevel.useMemory
