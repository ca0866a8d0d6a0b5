"""Store intermediate tables in the cluster's shared directory so they survive executor loss."""

import uuid
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.batches import with_small_batches
from landfall.sources.workspace import get_shared_folder


class ScratchDir:
    """A new folder of its own below ``spark.checkpoint.dir``.

    It is removed at the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._numbers = count(1)
        self._path = f"{get_shared_folder(spark)}/landfall/{prefix}-{uuid.uuid4().hex}"
        self._folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        if self._files.exists(self._folder) or not self._files.mkdirs(self._folder):
            raise OSError(f"{self._path} can't be made as a new folder")
        self._files.deleteOnExit(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.delete(self._folder, True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back to truncate its lineage."""
        path = f"{self._path}/{next(self._numbers)}"
        with_small_batches(df).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
