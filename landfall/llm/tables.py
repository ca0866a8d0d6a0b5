"""Read the corpus tables in a data directory: documents, labels, benchmark and conversations."""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.datasets import Inputs


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if there are too few files to use all cores."""
    return Inputs(spark, data_dir).spread(
        read_corpus_table(spark, data_dir, "documents"), "documents"
    )
