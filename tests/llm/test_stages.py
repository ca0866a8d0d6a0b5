"""Tests for resuming an interrupted pipeline. All stages and texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from landfall.llm.stages import INPUT_TABLES, resume_stages, run_stages


def add_file(data, table, name, ids):
    table_dir = data / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    texts = pa.array([f"text {doc_id}" for doc_id in ids], pa.string())
    arrow_table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": texts, "load": texts}
    )
    pq.write_table(arrow_table, table_dir / f"{name}.parquet")


def filters(started_stages, **conditions):
    """Build one filter stage per condition. Each appends its name to ``started_stages`` when run."""

    def make_filter_stage(name):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return stage

    return [(name, make_filter_stage(name)) for name in conditions]


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.collect())


@pytest.fixture
def folders(data, work):
    for table in INPUT_TABLES:
        add_file(data, table, "first", range(10))
    return str(data), str(work)


def test_resumes_from_failed_stage(spark, folders, work):
    failing_stages = filters(
        [], even="doc_id % 2 = 0", large="assert_true(doc_id < 8, 'down') IS NULL"
    )
    with pytest.raises(SparkRuntimeException, match="down"):
        resume_stages(spark, failing_stages, *folders)

    stages = filters(started_stages := [], even="doc_id % 2 = 0", large="doc_id > 3")
    resumed_df = resume_stages(spark, stages, *folders)
    assert started_stages == ["large"] and collect_doc_ids(resumed_df) == [4, 6, 8]
    assert sorted(resumed_df.collect()) == sorted(
        run_stages(spark, stages, folders[0]).collect()
    )

    reports_df = spark.read.json(str(work / "reports/corpus/stages")).select(
        "stage", "rows", "reused"
    )
    assert sorted(reports_df.collect()) == [
        ("even", 5, False),
        ("even", 5, True),
        ("large", 3, False),
    ]


@pytest.mark.parametrize("table", INPUT_TABLES)
def test_new_input_reruns_all_stages(spark, folders, data, table):
    stages = filters(started_stages := [], even="doc_id % 2 = 0", large="doc_id > 9")
    assert collect_doc_ids(resume_stages(spark, stages, *folders)) == []
    add_file(data, table, "second", [11, 12])
    assert collect_doc_ids(resume_stages(spark, stages, *folders)) == [12] * (
        table == "documents"
    )
    assert started_stages == ["even", "large"] * 2
