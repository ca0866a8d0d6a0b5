"""Executor-side file store access: list objects and resolve their keys to paths.

Uses Arrow because Spark's own listing goes through the driver and omits empty files.
"""

import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.functions.sql import literals
from landfall.schemas import BIGINT, BOOLEAN, TEXT, TIME, build_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = build_schema(
    prefix=TEXT, object_key=TEXT, last_modified=TIME, size=BIGINT
)

_ENTRY_SCHEMA = build_schema(LISTING_SCHEMA, is_folder=BOOLEAN)
_FOLDERS_PER_CORE = 8
_ENTRIES_PER_BATCH = 10_000
# Empty, "." and ".." key segments are escaped with a leading "%" to prevent path traversal.
# Segments that already look escaped are escaped again, so distinct keys never collide.
_INVALID_NAME_PATTERN = r"(?=%*\.{0,2}(?:/|\Z))"
# Checksums, success markers and temporary output from Hadoop's writers.
_METADATA_FILE_PATTERN = re.compile(r"\..+\.crc|_SUCCESS|_temporary")


def open_store(root_uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a store and the root path within it."""
    try:
        return FileSystem.from_uri(
            quote(re.sub(r"\As3[an]:", "s3:", root_uri), safe=":/@")
        )
    except (OSError, pa.ArrowException) as error:
        raise OSError(
            f"Arrow can't reach the single files of {root_uri}: {error}"
        ) from error


def key_to_path(root: str, key: str) -> str:
    return root + re.sub(f"/{_INVALID_NAME_PATTERN}", "/%", f"/{key}")


def _list_children(fs: FileSystem, root: str, folder: dict) -> Iterator[dict]:
    """Yield a folder's direct children that match its ``prefix``. Folder keys end in a slash."""
    prefix = folder["prefix"]
    key = folder["object_key"]
    path = key_to_path(root, key.removesuffix("/")) if key else root
    if fs.get_file_info(path).type != FileType.Directory:
        return
    for entry in fs.get_file_info(FileSelector(path)):
        is_folder = entry.type == FileType.Directory
        child_key = (
            key
            + re.sub(rf"\A%{_INVALID_NAME_PATTERN}", "", entry.base_name)
            + "/" * is_folder
        )
        if child_key.startswith(prefix) and not _METADATA_FILE_PATTERN.fullmatch(
            entry.base_name
        ):
            metadata = {
                "last_modified": entry.mtime,
                "size": entry.size,
                "is_folder": is_folder,
            }
            yield {"prefix": prefix, "object_key": child_key, **metadata}


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root_uri: str, enough_folders: float
) -> Iterator[pa.RecordBatch]:
    """Expand folders breadth-first until the queue is empty or reaches ``enough_folders``."""
    (fs, root), schema = open_store(root_uri), to_arrow_schema(_ENTRY_SCHEMA)
    for batch in batches:
        entries = batch.to_pylist()
        files = []
        folder_queue = deque()
        while True:
            for entry in entries:
                (folder_queue if entry["is_folder"] else files).append(entry)
                if len(files) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(files, schema)
                    files = []
            if not 0 < len(folder_queue) < enough_folders:
                break
            entries = _list_children(fs, root, folder_queue.popleft())
        yield pa.RecordBatch.from_pylist([*files, *folder_queue], schema)


def list_files(
    spark: SparkSession, root_uri: str, prefixes: Sequence[str]
) -> DataFrame:
    """Return a :data:`LISTING_SCHEMA` row per prefix and matching file, without opening files.

    One task per prefix discovers enough folders to use all cores, which then list them in parallel.
    """
    open_store(root_uri)
    num_cores = spark.sparkContext.defaultParallelism
    start_folders_df = spark.range(
        len(prefixes), numPartitions=max(len(prefixes), 1)
    ).selectExpr(
        f"string(array({literals(prefixes)})[id]) AS prefix",
        r"regexp_extract(prefix, r'(?s)\A.*/', 0) AS object_key",
        "true AS is_folder",
    )
    expand = partial(_expand_folders, root_uri=root_uri)
    return (
        start_folders_df.mapInArrow(
            partial(expand, enough_folders=num_cores * _FOLDERS_PER_CORE), _ENTRY_SCHEMA
        )
        .repartition(num_cores)
        .mapInArrow(partial(expand, enough_folders=float("inf")), _ENTRY_SCHEMA)
        .drop("is_folder")
    )
