"""Inspect the tables and reports in a work directory without Spark."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq


def list_live_files(table_dir: Path) -> list[Path]:
    """List the data files of a table's committed loads, excluding overwritten or compacted ones."""
    loads = {}
    for marker in sorted(table_dir.glob("load=*/_SUCCESS")):
        load_id, load_type, merged_count = re.match(
            r"load=(\d+)\.([a-z]+)-?(\d*)", marker.parent.name
        ).groups()
        first_replaced_id = (
            0 if load_type == "full" else int(load_id) - int(merged_count or 0)
        )
        loads = {n: load for n, load in loads.items() if n < first_replaced_id} | {
            int(load_id): marker.parent
        }
    return [file for load in loads.values() for file in sorted(load.rglob("part-*"))]


def _read_json_lines(file: Path) -> list[dict]:
    content = (
        gzip.decompress(file.read_bytes())
        if file.suffix == ".gz"
        else file.read_bytes()
    )
    return [json.loads(line) for line in content.split(b"\n")[:-1]]


def read_stored_rows(table_dir: Path) -> list[dict]:
    """Read the rows of a Parquet table, or the parsed lines of a text or JSON table."""
    rows = []
    for file in list_live_files(table_dir):
        is_parquet = file.suffix == ".parquet"
        rows += (
            pq.ParquetFile(file).read().to_pylist()
            if is_parquet
            else _read_json_lines(file)
        )
    return rows


def read_stored_values(table_dir: Path, column: str) -> list:
    return sorted(row[column] for row in read_stored_rows(table_dir))


def table_row_counts(work_dir: Path) -> dict[str, int]:
    """Count the rows written to each table since it was last overwritten."""

    def count_rows(file: Path) -> int:
        is_parquet = file.suffix == ".parquet"
        return (
            pq.read_metadata(file).num_rows
            if is_parquet
            else len(_read_json_lines(file))
        )

    tables = {load.parent for load in work_dir.rglob("load=*")}
    return {
        str(table.relative_to(work_dir)): sum(map(count_rows, list_live_files(table)))
        for table in tables
    }


def reports(work_dir: Path, topic: str) -> list[dict]:
    """Return the report records for a topic, oldest first, without the ``label`` field."""
    files = sorted(
        work_dir.glob(f"reports/*/{topic}/**/*.json"),
        key=lambda file: file.stat().st_mtime_ns,
    )
    records = [record for file in files for record in _read_json_lines(file)]
    return [
        {key: value for key, value in record.items() if key != "label"}
        for record in records
    ]
