"""Run corpus pipeline stages in order, each on the materialized output of the previous stage."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.batches import with_small_batches
from landfall.llm.scratch import ScratchDir
from landfall.llm.tables import read_corpus_table, documents
from landfall.operators.evaluation import collect_aggregates
from landfall.settings import Settings
from landfall.sources.tables import NO_COLUMNS
from landfall.sources.workspace import Workspace

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]

INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(spark: SparkSession, stages: Stages, data_dir: str) -> DataFrame:
    """Run all stages and return the final output. Outputs are deleted when the application ends."""
    docs = documents(spark, data_dir)
    scratch = ScratchDir(spark, "corpus")
    for _, stage in stages:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """Fingerprint the input files by path, size and modification time, reading no data columns."""
    fingerprint_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    tables = (
        read_corpus_table(spark, data_dir, name).selectExpr(fingerprint_expr)
        for name in INPUT_TABLES
    )
    fingerprints = reduce(DataFrame.union, tables).toDF("file").distinct()
    return collect_aggregates(
        fingerprints, version="lpad(hex(nvl(bit_xor(file), 0)), 16, '0')"
    )["version"]


def resume_stages(
    spark: SparkSession, stages: Stages, data_dir: str, work_dir: str
) -> DataFrame:
    """Like :func:`run_stages`, but persist each output in ``work_dir`` as a table named after its stage.

    Stages already completed on the same input files are skipped, and partial outputs are ignored.
    Changing the input files reruns all stages; changing the stages requires a new directory. Each
    stage's output row count is logged and stored under ``reports/``.
    """
    workspace = Workspace(spark, "corpus", Settings(work_dir=work_dir))
    docs = documents(spark, data_dir)
    version = _input_version(spark, data_dir)
    for name, stage in stages:
        table = workspace.table(name, NO_COLUMNS)
        completed_load = next(iter(table.loads(version)), None)
        load = completed_load or table.replace(
            with_small_batches(stage(spark, docs, data_dir)), version
        )
        docs = spark.read.parquet(load.path)
        workspace.report(
            "stages",
            stage=name,
            rows=docs.count(),
            reused=bool(completed_load),
            path=load.path,
        )
    return docs
