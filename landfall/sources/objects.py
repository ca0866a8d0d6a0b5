"""Read stored files as rows of ``object_key``, ``last_modified``, ``content`` and ``size``."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from landfall.functions.encoding import decode_utf8
from landfall.functions.fields import Field, extract_fields
from landfall.functions.sql import Sql, literal, literals, aliased_columns, struct
from landfall.functions.text import is_blank, split_lines
from landfall.functions.times import to_utc
from landfall.operators.evaluation import evaluate_once
from landfall.schemas import BUCKET_OBJECTS, INT, TEXT, TIME, build_schema
from landfall.sources.folders import Folder
from landfall.sources.tables import empty_dataframe

LINE_METADATA = build_schema(object_key=TEXT, last_modified=TIME, line_no=INT)
FILE_ERRORS = build_schema(LINE_METADATA, column_name=TEXT, reason=TEXT)

# True for exactly one row per file in the output of :func:`explode_lines`.
IS_FIRST_LINE = "line_no <= 1"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length bigint, content binary"
)


def _as_objects(files_df: DataFrame, root: Folder, key_prefix: str) -> DataFrame:
    """Convert ``binaryFile`` rows to the object schema.

    All columns except ``content`` are file metadata, so filters on them skip files unopened.
    """
    path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    return files_df.select(
        *aliased_columns(
            object_key=f"{literal(key_prefix)} || substr({path}, {len(root.uri.rstrip('/')) + 2})",
            last_modified=to_utc("_metadata.file_modification_time"),
            content="content",
            size="_metadata.file_size",
        )
    )


def read_files(
    spark: SparkSession, root: Folder, folders: Sequence[str], key_prefix: str = ""
) -> DataFrame:
    """Read the non-empty files in ``folders``, keyed by their path relative to ``root``."""
    if not folders:
        return with_size(empty_dataframe(spark, BUCKET_OBJECTS))
    paths = list(map(root.child, folders))
    files_df = spark.read.load(
        paths, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _as_objects(files_df, root, key_prefix)


def stream_files(
    reader: DataStreamReader, root: Folder, pattern: str, key_prefix: str = ""
) -> DataFrame:
    """Like :func:`read_files`, but stream from existing and new folders matching ``pattern``."""
    files_df = reader.load(
        root.child(pattern), "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _as_objects(files_df, root, key_prefix)


def with_size(objects_df: DataFrame) -> DataFrame:
    """Add ``size`` to table-backed objects. Computing it requires reading ``content``."""
    return objects_df.selectExpr("*", "bigint(length(content)) AS size")


def filter_by_folder(objects_df: DataFrame, folder: str) -> DataFrame:
    return objects_df.filter(f"startswith(object_key, {literal(f'{folder}/')})")


def day_folders(folder: str, start: date, end: date) -> list[str]:
    """Return ``folder/YYYY/MM/DD`` for each day from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the period ends on {end}, before it starts on {start}")
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [f"{folder}/{day:%Y/%m/%d}" for day in days]


def filter_by_subfolders(objects_df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Keep the objects in ``folders``, whose names must be sorted and of equal length."""
    prefixes = [f"{folder}/" for folder in folders]
    # The range predicate is pushed down to the file scan; the IN list makes the filter exact.
    upper_bound = prefixes[-1].removesuffix("/") + "0"
    return objects_df.filter(
        f"object_key >= {literal(prefixes[0])} AND object_key < {literal(upper_bound)} "
        f"AND substring(object_key, 1, {len(prefixes[0])}) IN ({literals(prefixes)})"
    )


def filter_modified_since(objects_df: DataFrame, start: datetime) -> DataFrame:
    return objects_df.filter(f"last_modified >= {literal(start)}")


def filter_non_empty(objects_df: DataFrame) -> DataFrame:
    return objects_df.filter("size > 0")


def explode_lines(objects_df: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with a 1-based ``line_no`` that counts blank lines.

    Every file produces at least one row: a blank first line is kept as a null line 1, and a file
    that isn't valid UTF-8 produces a null line 0.
    """
    explode_expr = (
        f"posexplode_outer({split_lines(decode_utf8('content'))}) AS (_place, _text)"
    )
    return (
        objects_df.selectExpr("*", explode_expr)
        .selectExpr(
            "* EXCEPT (content, size, _place, _text)",
            "coalesce(_place + 1, 0) AS line_no",
            f"IF({is_blank('_text')}, NULL, _text) AS line",
        )
        .filter(f"{IS_FIRST_LINE} OR line IS NOT NULL")
    )


def parse_json_lines(lines_df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Extract ``fields`` and source metadata, dropping lines that aren't JSON objects."""
    parsed_df = evaluate_once(lines_df, _found=extract_fields("line", fields)).filter(
        "_found IS NOT NULL"
    )
    return parsed_df.selectExpr(*LINE_METADATA.names, "_found.*")


def line_errors(is_loadable: Sql, invalid_columns: Sql = "array()") -> Sql:
    """Build an array of ``(column_name, reason)`` errors for a row of :func:`explode_lines`."""

    def build_error(column_name: Sql, reason: str) -> Sql:
        return struct(column_name=column_name, reason=literal(reason))

    return f"""CASE
        WHEN {is_loadable} THEN transform({invalid_columns}, _name -> {build_error("_name", "bad_value")})
        WHEN line_no = 0 THEN array({build_error("''", "bad_file")})
        WHEN line IS NOT NULL THEN array({build_error("''", "bad_line")})
        ELSE array() END"""
