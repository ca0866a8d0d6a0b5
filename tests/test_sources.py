"""Tests for stored tables, the catalog, the workspace and input sources."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from landfall.plans.alerts.jobs import alert_history_load, alert_type_summary
from landfall.schemas import BIGINT, TEXT, TIME, build_schema
from landfall.sources import catalog, tables
from landfall.sources.datasets import Inputs
from landfall.sources.identity import with_generated_ids
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace, get_shared_folder
from landfall.streaming.jobs import alert_staging_autoload
from tests.support.plans import explain_plan
from tests.support.rows import alert, to_json_lines, staged
from tests.support.stored import reports
from tests.support.tasks import measure_writes

ID_NAME_SCHEMA = build_schema(id=BIGINT, name=TEXT)


@pytest.fixture
def table(spark, work):
    return StoredTable(spark, str(work / "names"), ID_NAME_SCHEMA, key=["id"])


def names(spark, id_range, name):
    return spark.range(*id_range).selectExpr("id", f"'{name}' AS name")


def content(df):
    return "".join(name for _, name in sorted(df.collect()))


def test_table_supports_append_upsert_and_replace(spark, table):
    assert content(table.read()) == ""
    table.append(names(spark, (0, 3), "a"), "first")
    table.upsert(names(spark, (2, 4), "b"), "second")
    table.append(names(spark, (3, 5), "c").selectExpr("*", "'file' AS origin"), "third")
    assert content(table.read()) == "aabbcc"
    assert content(table.read(before="second")) == "aaa"

    table.compact()
    assert content(table.read()) == "aabbcc" and len(table.live_loads()) == 1
    assert (
        table.read(extra=build_schema(origin=TEXT)).filter("origin = 'file'").count()
        == 2
    )
    table.replace(names(spark, (0, 1), "d"), "fourth")
    assert content(table.read()) == "d"


def test_append_is_idempotent_per_label(spark, table):
    first_load = table.append(names(spark, (0, 2), "a"), "batch-1")
    reopened = StoredTable(spark, table.folder.path, ID_NAME_SCHEMA)
    assert reopened.append(names(spark, (0, 9), "b"), "batch-1") == first_load
    assert content(reopened.read()) == "aa"
    with pytest.raises(ValueError, match="label"):
        table.append(names(spark, (0, 1), "a"), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(names(spark, (0, 2), "a"), "first")
    failing_expr = "IF(id = 7, raise_error('disk full'), 'b') AS name"
    failing_df = spark.range(8, numPartitions=4).selectExpr("id", failing_expr)
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "second")
    assert content(table.read()) == "aa"
    table.replace(names(spark, (0, 3), "b"), "second")
    assert content(table.read()) == "bbb"


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_partitioned_write_does_not_buffer_rows(spark, work, tmp_path, file_format):
    table = StoredTable(
        spark, str(work), ID_NAME_SCHEMA, partition_by=["name"], file_format=file_format
    )
    df = spark.range(6).selectExpr("id", "IF(id % 2 = 0, 'a', 'b') AS name")
    metrics = measure_writes(spark, tmp_path / "log", lambda: table.append(df, "first"))
    assert metrics.rows == 6 and metrics.held_bytes == 0
    assert content(table.read()) == "ababab"


def test_task_with_many_output_partitions_writes_one_file_each(spark, work):
    table = StoredTable(
        spark, str(work), ID_NAME_SCHEMA, partition_by=["name"], regroup=False
    )
    df = spark.range(150, numPartitions=1).selectExpr(
        "id", "'n' || nullif(id % 50, 0) AS name"
    )
    table.append(df, "first")
    assert sorted(table.read().collect()) == df.collect()
    assert len(list(work.rglob("*.parquet"))) == 50


def test_generated_ids_do_not_collide_with_existing_ids(spark, work):
    table = StoredTable(
        spark, str(work), build_schema(id=BIGINT, ingestion_timestamp=TIME)
    )
    table.create_from(
        spark.sql("SELECT 5L AS id, localtimestamp() AS ingestion_timestamp")
    )
    for label, count in enumerate((300, 0, 300)):
        table.append(
            with_generated_ids(spark.range(count, numPartitions=3).drop("id"), table),
            str(label),
        )
    assert table.read().select("id").distinct().count() == 601
    assert table.read().selectExpr("max(id)").first()[0] == 605


def test_create_from_raises_after_append(spark, table):
    table.append(names(spark, (0, 1), "a"), "first")
    with pytest.raises(ValueError, match="first rows"):
        table.create_from(names(spark, (1, 2), "b"))


def test_small_loads_are_compacted_without_rewriting_older_loads(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "LOADS_PER_MERGE", 2)
    base_load = table.append(names(spark, (0, 6), "a"), "base")
    for batch_id, name in enumerate("bcdef"):
        table.upsert(names(spark, (batch_id, batch_id + 2), name), f"stream-{batch_id}")
        table.merge_small_loads("stream-")
    assert (
        content(table.read()) == "bcdeff"
        and content(table.read(before="stream-2")) == "bccaaa"
    )
    oldest, merged, newest = StoredTable(
        spark, table.folder.path, ID_NAME_SCHEMA
    ).live_loads()
    assert oldest == base_load and [
        table.scan([load]).count() for load in (merged, newest)
    ] == [5, 2]


def test_directory_is_relisted_only_after_external_write(spark, table, monkeypatch):
    table.append(names(spark, (0, 1), "a"), "first")
    with monkeypatch.context() as patch:
        patch.setattr(table.folder, "matching", pytest.fail)
        table.append(names(spark, (1, 2), "b"), "second")
    StoredTable(spark, table.folder.path, ID_NAME_SCHEMA).append(
        names(spark, (2, 3), "c"), "other"
    )
    assert content(table.read()) == "abc"


def test_catalog_publishes_only_committed_loads(spark, settings):
    workspace = Workspace(spark, "test", settings)
    table = workspace.table("names", ID_NAME_SCHEMA, partition_by=["name"])
    name = f"{workspace.create_schema()}.names"
    table.append(names(spark, (0, 2), "a"), "first")
    uncommitted_path = Path(
        table.folder.path, "load=000000002.append.second.0", "name=x"
    )
    spark.range(1).write.parquet(str(uncommitted_path))
    assert catalog.publish_table(table, name) == 1
    table.append(names(spark, (2, 3), "b"), "second")
    assert [catalog.publish_table(table, name), catalog.publish_table(table, name)] == [
        1,
        0,
    ]
    assert content(spark.table(name).select("id", "name")) == "aab"


def test_large_warning_report_stores_all_rows(spark, settings, work, caplog):
    Workspace(spark, "test", settings).warn_of_rows("many", spark.range(130))
    assert sorted(row["id"] for row in reports(work, "many")) == list(range(130))
    assert "130 cases in" in caplog.text


def test_shared_folder_is_resolved_from_spark_config():
    def make_stub_session(checkpoint_dir):
        config = {
            "spark.checkpoint.dir": checkpoint_dir,
            "spark.sql.warehouse.dir": "hdfs:///warehouse/",
        }
        return SimpleNamespace(
            conf=config, sparkContext=SimpleNamespace(getCheckpointDir=str)
        )

    assert get_shared_folder(make_stub_session("hdfs:///shared")) == "hdfs:///shared"
    assert get_shared_folder(make_stub_session(None)) == "hdfs:///warehouse"


def test_loads_raw_files_and_reports_from_work_dir(spark, data, work, settings):
    def put_object(key, body):
        (data / "bucket_objects" / key).parent.mkdir(parents=True, exist_ok=True)
        (data / "bucket_objects" / key).write_bytes(body)

    put_object("webhook-data/2025/a b%é.json", to_json_lines(alert(), alert()))
    put_object("copy-job/1.json", to_json_lines(staged()))
    loaded_df = alert_history_load(spark, str(data), settings)
    assert {row.object_key for row in loaded_df.collect()} == {
        "webhook-data/2025/a b%é.json"
    }
    alert_staging_autoload(spark, str(data), settings)
    put_object("copy-job/2.json", to_json_lines(staged()))
    assert alert_staging_autoload(spark, str(data), settings).count() == 2
    assert alert_type_summary(spark, work).first().alert_count == 4


def test_missing_table_raises_file_not_found(spark, data, settings):
    (data / "network_alerts").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="network_alerts"):
        alert_type_summary(spark, str(data))
    with pytest.raises(FileNotFoundError, match="bucket_objects"):
        alert_staging_autoload(spark, str(data), settings)


def test_table_is_repartitioned_only_with_too_few_row_groups(spark, data):
    num_cores = spark.sparkContext.defaultParallelism
    if num_cores < 2:
        pytest.skip("there is no idle core to spread to")
    for name, num_files in (("one", 1), ("many", num_cores)):
        df = spark.range(20000, numPartitions=num_files).selectExpr(
            "sha2(string(id), 256) AS body"
        )
        df.write.parquet(str(data / name / "webhook_requests.parquet"))
        plan = explain_plan(
            Inputs(spark, str(data / name)).spread_table("webhook_requests")
        )
        assert ("Exchange" in plan) == (num_files == 1)
