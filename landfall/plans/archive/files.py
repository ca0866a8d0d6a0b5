"""Inventory stored files and copy them without parsing their content."""

import hashlib
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.sql import literal, aliased_columns
from landfall.functions.text import first_group
from landfall.functions.times import utc_now
from landfall.schemas import BIGINT, TEXT, build_schema, select_fields
from landfall.sources.stores import open_store, key_to_path
from landfall.sources.tables import StoredTable

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_RESULT_SCHEMA = build_schema(
    source_key=TEXT, dest_key=TEXT, size_bytes=BIGINT, sha256=TEXT, error=TEXT
)
# Remote copies are I/O-bound, so each task copies this many files concurrently.
MAX_CONCURRENT_REMOTE_COPIES = 16


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by top-level folder and modification date."""
    folder = first_group("object_key", r"\A([^/]*)/")
    return listing_df.groupBy(
        *aliased_columns(folder=folder, modified_date="date(last_modified)")
    ).agg(
        *aliased_columns(
            files="count_if(size > 0)",
            empty_files="count_if(size = 0)",
            total_bytes="sum(size)",
            first_key="min(IF(size > 0, object_key, NULL))",
            newest="max(last_modified)",
        )
    )


def aggregate_by_prefix(listing_df: DataFrame) -> DataFrame:
    return listing_df.groupBy("prefix").agg(
        *aliased_columns(prefix_files="count_if(size > 0)", prefix_bytes="sum(size)")
    )


def with_prefix_totals(listing_df: DataFrame) -> DataFrame:
    """Return each listed object with its prefix's non-empty file count and total size."""
    objects_df = listing_df.selectExpr("prefix", "object_key", "size AS size_bytes")
    # Safe to broadcast: the totals have one row per requested prefix.
    return objects_df.join(aggregate_by_prefix(listing_df).hint("broadcast"), "prefix")


def map_destination_keys(
    objects_df: DataFrame, source_folder: str, dest_folder: str
) -> DataFrame:
    """Map each source object to a ``dest_key`` with the same relative path in ``dest_folder``."""
    dest_key = f"concat({literal(dest_folder)}, substring(object_key, {len(source_folder) + 1}))"
    return objects_df.selectExpr(
        "object_key AS source_key", f"{dest_key} AS dest_key", "content"
    )


def pack_files(objects_df: DataFrame, table: StoredTable, label: str) -> DataFrame:
    """Append missing files as rows of an object table.

    Returns a :data:`COPY_RESULT_SCHEMA` row for every object in the table. Use this for large
    numbers of small files, where one request per file is too expensive.
    """
    rows_df = objects_df.selectExpr(
        "dest_key AS object_key",
        f"{utc_now()} AS last_modified",
        "content",
        "source_key",
    )
    table.append_missing(rows_df, label, ["object_key"])
    return table.read(extra=select_fields(COPY_RESULT_SCHEMA, "source_key")).selectExpr(
        "source_key",
        "object_key AS dest_key",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
        "string(NULL) AS error",
    )


def _read_file_if_exists(files: FileSystem, path: str) -> bytes | None:
    try:
        with files.open_input_file(path) as input_file:
            return input_file.read()
    except FileNotFoundError:
        return None


def _copy_file(files: FileSystem, root: str, row: dict) -> dict:
    path = key_to_path(root, row["dest_key"])
    try:
        dest_content = _read_file_if_exists(files, path)
        # Write only if the file is missing or was partially written by a failed task.
        if dest_content != row["content"] and row["content"].startswith(
            dest_content or b""
        ):
            files.create_dir(path.rsplit("/", 1)[0])
            with files.open_output_stream(path, compression=None) as output_stream:
                output_stream.write(row["content"])
            dest_content = _read_file_if_exists(files, path)
    except (OSError, pa.ArrowInvalid) as error:
        return row | {"error": str(error)}
    if dest_content != row["content"]:
        return row | {"error": "the destination holds other content"}
    return row | {
        "size_bytes": len(dest_content),
        "sha256": hashlib.sha256(dest_content).hexdigest(),
    }


def write_files(objects_df: DataFrame, root_uri: str) -> DataFrame:
    """Lazily write each row's ``content`` to the file ``dest_key`` under ``root_uri``.

    Returns one :data:`COPY_RESULT_SCHEMA` row per file, with the size and checksum of the content
    read back, or the error. An existing file with conflicting content is reported and left
    unchanged. Spark's writers can't set file names, so tasks write through Arrow. Raises
    immediately if Arrow can't access the store.
    """
    open_store(root_uri)
    schema = to_arrow_schema(COPY_RESULT_SCHEMA)

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_store(root_uri)
        with ThreadPoolExecutor(MAX_CONCURRENT_REMOTE_COPIES) as pool:
            map_fn = map if isinstance(filesystem, LocalFileSystem) else pool.map
            for batch in batches:
                results = map_fn(
                    partial(_copy_file, filesystem, root), batch.to_pylist()
                )
                yield pa.RecordBatch.from_pylist(list(results), schema)

    return objects_df.selectExpr("source_key", "dest_key", "content").mapInArrow(
        copy_partition, COPY_RESULT_SCHEMA
    )
