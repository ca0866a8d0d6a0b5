"""Tests for the shuffle volume of merges and its distribution across tasks.

The records and their comments are synthetic test data.
"""

import random

import pytest

from landfall.plans.attendance import history, jobs
from landfall.session import create_sort_session
from landfall.sources.datasets import Inputs
from landfall.sources.workspace import Workspace
from tests.support.plans import configured
from tests.support.rows import at, landed, make_attendance_history_row
from tests.support.tables import add_file, write_tables
from tests.support.tasks import collect_task_metrics

MEGABYTE = 1024**2


def comment(seed: int, size: int) -> str:
    """Return a random hex string that shuffle compression cannot shrink."""
    return random.Random(seed).randbytes(size // 2).hex()


@pytest.mark.parametrize("kept_time", [None, at(11, 8), at(12)])
def test_merge_does_not_shuffle_unchanged_row_values(
    spark, data, settings, tmp_path, kept_time
):
    rows = [
        make_attendance_history_row(n, comment=comment(n, 4096)) for n in range(1000)
    ]
    rows += [
        make_attendance_history_row(1),
        make_attendance_history_row(2, modifiedon=kept_time, comment="stays"),
    ]
    changes = [
        landed(1, comment="first"),
        landed(2, arrival=11, comment="second"),
        landed(1000),
    ]
    # Make the changes too large to broadcast, as they would be in a real merge.
    changes = [
        change | {"attendancereason": comment(change["id"], 20_000)}
        for change in changes
    ]
    write_tables(data, {"attendance_history": rows, "attendance_landing": changes})
    inputs = Inputs(spark, str(data))
    workspace = Workspace(spark, "test", settings)
    history.convert_to_lake(inputs.table("attendance_history"), workspace, "start")
    lake = history.lake_table(workspace)

    def merge_twice():
        for label, predicate in {"first": "id != 2", "second": "id = 2"}.items():
            history.upsert_landed_records(
                inputs.table("attendance_landing").filter(predicate), lake, label
            )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        tasks = collect_task_metrics(spark, tmp_path / "log", merge_twice)
    written_df = lake.scan(lake.loads()[1:], history.MERGE_ACTION_SCHEMA).select(
        "id", "action", "comment"
    )
    assert sorted(written_df.collect()) == [
        (1, "updated", "first"),
        (1, "updated", "first"),
        (2, "kept", "stays"),
        (2, "updated", "second"),
        (1000, "inserted", None),
    ]
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < MEGABYTE
    )


@pytest.mark.parametrize(
    "job", [jobs.attendance_lake_time_travel, jobs.attendance_merge_latest]
)
def test_large_merge_distributes_shuffle_across_tasks(
    spark, data, settings, tmp_path, job
):
    add_file(
        data,
        "attendance_history",
        [make_attendance_history_row(n, on=12) for n in range(800)],
    )
    for start_id in range(0, 800, 100):
        ids = range(start_id, start_id + 100)
        add_file(
            data,
            "attendance_landing",
            [landed(n, comment=comment(n, 65536)) for n in ids],
        )
    single_partition_config = {"spark.sql.shuffle.partitions": "1"}
    with configured(spark, single_partition_config):
        tasks = collect_task_metrics(
            spark, tmp_path / "log", lambda: job(spark, str(data), settings)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    shuffle_read_bytes = [
        task["Shuffle Read Metrics"]["Local Bytes Read"] for task in tasks
    ]
    assert max(shuffle_read_bytes) < sum(shuffle_read_bytes) / 2


def test_sort_session_preserves_smaller_configured_partition_sizes(spark):
    config = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
        "spark.sql.shuffle.partitions": "50",
    }
    with configured(spark, config):
        session = create_sort_session(spark, 80 * MEGABYTE)
    assert [int(session.conf.get(key)) for key in config] == [
        MEGABYTE,
        2 * MEGABYTE,
        50,
    ]
    session = create_sort_session(spark, 80 * MEGABYTE)
    assert [int(session.conf.get(key)) for key in config] == [
        8 * MEGABYTE,
        16 * MEGABYTE,
        10,
    ]
