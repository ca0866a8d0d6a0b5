"""Batch and streaming readers for the input tables in a data folder."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from landfall.functions.sql import literal, literals
from landfall.schemas import INPUT_TABLES
from landfall.session import create_stream_session
from landfall.settings import Settings
from landfall.sources import stages
from landfall.sources.folders import Folder
from landfall.sources.objects import (
    day_folders,
    filter_by_folder,
    filter_by_subfolders,
    explode_lines,
    read_files,
    stream_files,
    with_size,
)
from landfall.sources.stages import LANDED_RECORDS, RAW_FOLDER, STAGING_FOLDER
from landfall.sources.stores import LISTING_SCHEMA, list_files
from landfall.sources.tables import StoredTable, TableFolder

OBJECTS = "bucket_objects"
LANDING = "attendance_landing"

# Tasks read whole Parquet row groups. Typical row group size and Spark's minimum split size:
_ROW_GROUP_BYTES = 128 * 1024**2
_MIN_SPLIT_BYTES = 4 * 1024**2
# JSON compresses about 10x in Parquet, so even this little data justifies a separate task.
_MIN_BYTES_PER_TASK = 256 * 1024
# Pages repeat the same keys in every record, so they compress by this additional factor.
_EXTRA_COMPRESSION_RATIOS = {"attendance_pages": 6}
# An autoscaling cluster has very few cores when a stream starts, so assume at least this many.
_ASSUMED_CORES = 64
# Spark's maxFileAge has no unlimited setting, so use an effectively infinite value.
_UNLIMITED_FILE_AGE_DAYS = 10**8


def _stream_reader(session: SparkSession, settings: Settings) -> DataStreamReader:
    num_cores = max(session.sparkContext.defaultParallelism, _ASSUMED_CORES)
    # By default Spark skips files more than a week older than the latest one it has seen.
    max_delay = settings.max_file_delay
    return session.readStream.options(
        maxBytesPerTrigger=settings.max_batch_bytes or 2 * _ROW_GROUP_BYTES * num_cores,
        maxFileAge=(
            f"{ceil(max_delay.total_seconds())}s"
            if max_delay
            else f"{_UNLIMITED_FILE_AGE_DAYS}d"
        ),
    )


def read_table_stream(table: StoredTable, settings: Settings) -> DataFrame:
    """Stream the existing and newly added rows of a stored table."""
    return table.stream(
        _stream_reader(create_stream_session(table.spark, settings), settings)
    )


class Inputs:
    """Reader for the tables in a data folder. A table ``name`` is resolved in this order:

    * the Parquet file or folder ``<name>.parquet``;
    * for ``bucket_objects``, the individual files under the folder of that name;
    * for ``attendance_landing``, the records written by a landing job;
    * the stored table ``<name>``.

    Objects also include the files staged and the payloads archived by ingestion jobs, so one
    job's work folder can serve as the data folder of a downstream job.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = TableFolder(spark, data_dir)

    def look_for(self, name: str) -> str | None:
        """Return the relative path of a table's file or folder, or None if it doesn't exist."""
        if self.folder.contains(f"{name}.parquet"):
            return f"{name}.parquet"
        if name == OBJECTS:
            return name if self.folder.contains(name) else None
        if name == LANDING and self.folder.contains(LANDED_RECORDS):
            return LANDED_RECORDS
        return (
            name
            if name in INPUT_TABLES and self.folder.matching(f"{name}/load=*")
            else None
        )

    def entry(self, name: str) -> str:
        if table_path := self.look_for(name):
            return table_path
        raise FileNotFoundError(f"there is no table {name} in {self.folder.path}")

    def size(self, *names: str) -> int:
        """Return the total size of the given tables in bytes. Missing tables count as zero."""
        return sum(
            self.folder.size(path) for name in names if (path := self.look_for(name))
        )

    def _stored(self, name: str) -> StoredTable:
        return self.folder.table(name, INPUT_TABLES[name], key=["id"])

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. For the object store, see :meth:`objects`."""
        table_path = self.entry(name)
        if table_path == LANDED_RECORDS:
            return stages.cast_to_landing_schema(
                stages.landed_records(self.folder).read()
            )
        if table_path == name:
            return self._stored(name).read()
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            self.folder.child(table_path)
        )

    def find(self, name: str) -> DataFrame | None:
        """Read any table, inferring the schema of ``<name>.parquet``. Return None if missing."""
        table_path = self.look_for(name)
        if table_path == f"{name}.parquet":
            return self.spark.read.parquet(self.folder.child(table_path))
        return self.table(name) if table_path else None

    def stream(self, name: str, settings: Settings) -> DataFrame:
        """Stream rows from a table's existing and new files, reading each file once."""
        table_path = self.entry(name)
        if table_path == LANDED_RECORDS:
            return stages.cast_to_landing_schema(
                read_table_stream(stages.landed_records(self.folder), settings)
            )
        if table_path == name:
            return read_table_stream(self._stored(name), settings)
        return self._parquet_stream(
            name, create_stream_session(self.spark, settings), settings
        )

    def _parquet_stream(
        self, name: str, session: SparkSession, settings: Settings
    ) -> DataFrame:
        reader = _stream_reader(session, settings).schema(INPUT_TABLES[name])
        if self.folder.matching(f"{self.entry(name)}/*=*"):
            return reader.parquet(self.folder.child(f"{name}.parquet"))
        # The file stream source only accepts a single file as a glob pattern, hence the braces.
        return reader.parquet(self.folder.child(f"{{{name}.parquet}}"))

    def spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a table's rows to use idle cores before expensive work such as parsing.

        The shuffle is skipped if the table scan already provides enough parallelism.
        """
        table_path = self.look_for(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        scan_tasks = total_bytes = 0
        for file_size in self.folder.file_sizes(table_path) if table_path else ():
            scan_tasks += ceil(file_size / _ROW_GROUP_BYTES)
            total_bytes += file_size
            if scan_tasks * 2 > num_cores:
                return df
        num_partitions = min(
            num_cores,
            total_bytes * _EXTRA_COMPRESSION_RATIOS.get(name, 1) // _MIN_BYTES_PER_TASK,
        )
        if total_bytes > _MIN_SPLIT_BYTES and (
            row_groups := self.folder.row_groups(table_path)
        ):
            scan_tasks = min(row_groups, ceil(total_bytes / _MIN_SPLIT_BYTES))
        return (
            df.repartition(num_partitions)
            if 0 < scan_tasks * 2 <= num_partitions
            else df
        )

    def spread_table(self, name: str) -> DataFrame:
        """Read a table and repartition it for expensive per-row work; see :meth:`spread`."""
        return self.spread(self.table(name), name)

    @property
    def store(self) -> Folder | None:
        """The object store's root folder if it is file-backed, otherwise None."""
        is_file_backed = self.look_for(OBJECTS) == OBJECTS
        return (
            Folder(self.spark, self.folder.child(OBJECTS)) if is_file_backed else None
        )

    def ingested(self, folder: str) -> list[DataFrame]:
        """Read the output of ingestion jobs for one top-level folder of the object store."""
        if folder == STAGING_FOLDER and self.folder.contains(stages.STAGED_ALERTS):
            return [stages.read_staged_objects(self.folder)]
        archives = stages.list_raw_archives(self.folder) if folder == RAW_FOLDER else []
        return [with_size(archive.read()) for archive in archives]

    def has_objects(self, folder: str) -> bool:
        return bool(self.look_for(OBJECTS) or self.ingested(folder))

    def objects(self, folder: str, days: tuple[date, date] | None = None) -> DataFrame:
        """Read a top-level folder, or only its ``YYYY/MM/DD`` subfolders in the ``days`` range.

        For a file-backed store, only those folders are listed, and Spark skips empty files.
        """
        paths = day_folders(folder, *days) if days else [folder]
        dfs = self.ingested(folder)
        if store := self.store:
            dfs.append(
                read_files(self.spark, store, list(filter(store.contains, paths)))
            )
        elif self.look_for(OBJECTS) or not dfs:
            dfs.append(with_size(self.table(OBJECTS)))
        objects_df = reduce(DataFrame.unionByName, dfs)
        return (
            filter_by_subfolders(objects_df, paths)
            if days
            else filter_by_folder(objects_df, folder)
        )

    def objects_with_empty(self, folder: str) -> DataFrame:
        """Read a folder like :meth:`objects`, but include zero-byte files."""
        if not self.store:
            return self.objects(folder)
        empty_files_df = self.listing([f"{folder}/"]).filter("size = 0")
        empty_files_df = empty_files_df.selectExpr(
            "* EXCEPT (prefix)", "X'' AS content"
        )
        return self.objects(folder).unionByName(empty_files_df)

    def staging_stream(self, settings: Settings) -> DataFrame:
        """Stream existing and new files from the staging folder, reading each file once."""
        session = create_stream_session(self.spark, settings)
        staged_df = stages.stream_staged_objects(
            self.folder, _stream_reader(session, settings)
        )
        if store := self.store:
            reader = _stream_reader(session, settings)
            return staged_df.unionByName(
                stream_files(reader, store, f"{{{STAGING_FOLDER}}}")
            )
        if not self.look_for(OBJECTS) and self.ingested(STAGING_FOLDER):
            return staged_df
        # Unlike a file-backed store, a table can contain duplicate keys.
        objects_df = filter_by_folder(
            self._parquet_stream(OBJECTS, session, settings), STAGING_FOLDER
        )
        return staged_df.unionByName(
            with_size(objects_df).dropDuplicates(["object_key"])
        )

    def listing(self, prefixes: Sequence[str]) -> DataFrame:
        """List the key, modification time and size of the objects under each prefix.

        For a file-backed store, no files are opened.
        """
        if store := self.store:
            return list_files(self.spark, store.uri, prefixes)
        prefix_filter = " OR ".join(
            f"startswith(object_key, {literal(prefix)})" for prefix in prefixes
        )
        matching_prefixes = (
            f"filter(array({literals(prefixes)}), _it -> startswith(object_key, _it))"
        )
        objects_df = with_size(self.table(OBJECTS)).filter(prefix_filter or "false")
        return objects_df.selectExpr("*", f"explode({matching_prefixes}) AS prefix").to(
            LISTING_SCHEMA
        )

    def lines(self, objects_df: DataFrame) -> DataFrame:
        """Explode files into lines, repartitioning as needed to avoid skew from large files."""
        return self.spread(explode_lines(objects_df), OBJECTS)
