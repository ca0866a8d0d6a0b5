"""Intermediate tables that a job writes to its work folder for downstream jobs to read."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from landfall.functions.text import first_group
from landfall.schemas import (
    ATTENDANCE_LANDING,
    BUCKET_OBJECTS,
    DATE,
    DAY_PARTITION_TEXT,
    FLAT_TEXT,
    PAGE_RECORD,
    TEXT,
    build_schema,
)
from landfall.sources.objects import read_files, stream_files
from landfall.sources.tables import ADDING_LOADS, LINES, StoredTable, TableFolder

# Object store folders under which the staged files and raw archives are exposed.
STAGING_FOLDER = "copy-job"
RAW_FOLDER = "raw"

STAGED_ALERTS = "staged_alerts"
RAW_ARCHIVES = "raw_archive"
LANDED_RECORDS = "landed_records"

RECORDS_PER_FILE = 5000


def _small_file_options() -> dict[str, int]:
    return {"maxRecordsPerFile": RECORDS_PER_FILE}


def hourly_staging_table(folder: TableFolder) -> StoredTable:
    """Return the JSON Lines staging table, partitioned by date and hour.

    Each file is small enough for a single task to read in full.
    """
    table_options = {
        "partition_by": ["date", "hour"],
        "file_format": "text",
        "options": _small_file_options(),
    }
    return folder.table(
        STAGED_ALERTS, build_schema(LINES, date=DATE, hour=TEXT), **table_options
    )


def read_staged_objects(folder: TableFolder) -> DataFrame:
    """Read the staged files in place, as objects in the staging folder."""
    table = hourly_staging_table(folder)
    load_folders = [f"load={load.name}" for load in table.live_loads()]
    return read_files(table.spark, table.folder, load_folders, f"{STAGING_FOLDER}/")


def stream_staged_objects(folder: TableFolder, reader: DataStreamReader) -> DataFrame:
    """Like :func:`read_staged_objects`, but stream existing and newly staged files."""
    table = hourly_staging_table(folder)
    files_df = stream_files(reader, table.folder, ADDING_LOADS, f"{STAGING_FOLDER}/")
    return files_df.filter(
        table.is_streamed(first_group("object_key", "/load=([^/]+)"))
    )


def raw_archive(folder: TableFolder, job: str) -> StoredTable:
    """Return a job's archive table of raw payloads, sorted by object key.

    Each file holds many payloads, since one file per request would overload the object store.
    """
    return folder.table(f"{RAW_ARCHIVES}/{job}", BUCKET_OBJECTS, sort_by=["object_key"])


def list_raw_archives(folder: TableFolder) -> list[StoredTable]:
    return [
        raw_archive(folder, path.split("/")[1])
        for path in folder.matching(f"{RAW_ARCHIVES}/*")
    ]


def landed_records(folder: TableFolder) -> StoredTable:
    table_options = {
        "partition_by": DAY_PARTITION_TEXT.names,
        "options": _small_file_options(),
    }
    return folder.table(
        LANDED_RECORDS, FLAT_TEXT, sort_by=PAGE_RECORD.names, **table_options
    )


def landed_json_table(folder: TableFolder) -> StoredTable:
    """Return the JSON copy of the landed records, stored separately to avoid mixing formats."""
    table_options = {
        "partition_by": DAY_PARTITION_TEXT.names,
        "options": _small_file_options(),
        "regroup": False,
    }
    return folder.table(
        f"{LANDED_RECORDS}_json", FLAT_TEXT, file_format="json", **table_options
    )


def cast_to_landing_schema(records: DataFrame) -> DataFrame:
    """Cast landed string columns to the landing schema. Failed casts produce null."""
    source_names = {"schoolid": "school_id", "landed_at": "run_at"}
    typed_columns = [
        records[source_names.get(field.name, field.name)]
        .try_cast(field.dataType)
        .alias(field.name)
        for field in ATTENDANCE_LANDING
    ]
    return records.select(typed_columns)
