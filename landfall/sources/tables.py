"""Tables stored as plain Spark output folders, with one ``load=...`` partition per write.

Each load is written to a new folder and is committed once Spark adds the ``_SUCCESS`` marker.
An interrupted write therefore leaves the table unchanged, and files are never overwritten or
deleted. Writes are idempotent: each load has a label, and writing the same label again is a
no-op, so micro-batches are safe to replay. Concurrent writers to a table are not supported.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from landfall.functions.sql import Sql, literal, literals, aliased_columns
from landfall.operators.evaluation import Step, bind_to_session, unchanged, with_columns
from landfall.operators.joins import lookup_join, anti_join, semi_join
from landfall.operators.quality import require_schema
from landfall.schemas import LOAD_COLUMN, TEXT, build_schema, select_fields
from landfall.session import clone_session
from landfall.sources.folders import Folder

LoadKind = Literal["append", "upsert", "full"]

LINES = build_schema(value=TEXT)
NO_COLUMNS = build_schema()

# Label prefix for loads that seed a table from the input table of the same name.
INITIAL = "initial"
# Glob for the folders of loads that add new rows. Excludes upserts and compacted loads.
ADDING_LOADS = "load=*.{append,full}.*"
# Number of streaming loads to compact into one, and the limit on their combined size.
LOADS_PER_MERGE = 32
MOST_MERGED_BYTES = 8 * 1024**3

# By default a task sorts all its rows by partition before writing, and in memory they take many
# times the compressed size used to plan the input splits. Concurrent writers avoid the sort by
# keeping a file open per partition. A task that reaches this limit sorts its remaining rows.
_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

_LABEL = re.compile(r"[A-Za-z0-9_-]+")
_LOAD_FOLDER = re.compile(
    rf"load=(\d+)\.(append|upsert|full)(?:-(\d+))?\.({_LABEL.pattern})\.\w+"
)


@dataclass(frozen=True)
class Load:
    """A committed write. ``full`` replaces all earlier rows; ``upsert`` replaces matching keys.

    For a compacted load, ``merges`` is the number of preceding loads it combines and supersedes.
    """

    number: int
    kind: LoadKind
    label: str
    path: str
    merges: int = 0

    @property
    def name(self) -> str:
        """The value of the ``load`` partition column. Names sort in commit order."""
        return self.path.rsplit("/load=", 1)[1]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    return (
        spark.range(1)
        .select(F.inline(F.array(F.lit(None).cast(schema))))
        .filter("false")
    )


def is_loaded_by_run(run: str) -> Sql:
    """Build a predicate for rows from loads labelled ``<run>-...``. Requires ``LOAD_COLUMN``."""
    return f"contains(load, {literal(f'.{run}-')})"


class StoredTable:
    """A table that supports atomic append, upsert and replace operations.

    Args:
        schema: The table schema. A load may store additional columns, such as lineage metadata,
            which are only read when requested via ``extra``.
        key: Non-null columns used to match rows in an upsert.
        partition_by: Columns to partition each load by.
        regroup: Whether to rebalance rows by the partition columns before writing.
        sort_by: Columns to sort by within each file.
        generated: Columns derived from other columns at write time, which keeps them out of
            the shuffle.
        file_format: ``parquet``, ``json``, or ``text`` for a table with the :data:`LINES` schema.
        options: Options for Spark's writer.
        after_write: Callback invoked after each successful write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        regroup: bool = True,
        sort_by: Sequence[str] = (),
        generated: Mapping[str, Sql] | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str | int] | None = None,
        after_write: Callable[["StoredTable"], None] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.regroup = regroup
        self.sort_by = list(sort_by)
        self.generated = dict(generated or {})
        self.file_format = file_format
        self.options = dict(options or {})
        self.after_write = after_write
        self._loads: list[Load] = []
        self._written_at = 0

    def loads(self, prefix: str = "") -> list[Load]:
        """Return the committed loads whose label starts with ``prefix``, oldest first.

        The cached listing is reused if the folder is unchanged since this instance's last write.
        """
        if not self._written_at or self._written_at != self.folder.modified():
            committed = list(self._loads)
            for name in self.folder.matching(
                "load=*", f"load={committed[-1].name}" if committed else ""
            ):
                match = _LOAD_FOLDER.fullmatch(name)
                if match and self.folder.contains(f"{name}/_SUCCESS"):
                    number, kind, num_merged, label = match.groups("0")
                    path = self.folder.child(name)
                    committed.append(
                        Load(int(number), kind, label, path, int(num_merged))
                    )
            self._loads = committed
        return [load for load in self._loads if load.label.startswith(prefix)]

    def live_loads(self, before: str | None = None) -> list[Load]:
        """Return the loads in the current snapshot, or the snapshot ``before`` a label or run."""
        live_loads: list[Load] = []
        for load in self.loads():
            if before and f"{load.label}-".startswith(f"{before}-"):
                break
            while live_loads and (
                load.kind == "full"
                or live_loads[-1].number >= load.number - load.merges
            ):
                live_loads.pop()
            live_loads.append(load)
        return live_loads

    def scan(self, loads: Sequence[Load], extra: StructType = NO_COLUMNS) -> DataFrame:
        """Read all rows written by ``loads``, including rows that have since been superseded."""
        read_schema = build_schema(self.schema, extra).toNullable()
        if not loads:
            return empty_dataframe(self.spark, read_schema)
        paths = [load.path for load in loads]
        return self.spark.read.load(
            paths, self.file_format, read_schema, **self._root()
        ).to(read_schema)

    def _root(self) -> dict[str, str]:
        """Return ``basePath`` for partition discovery, unless the schema has its own ``load``."""
        has_load_column = "load" in map(str.lower, self.schema.names)
        return {} if has_load_column else {"basePath": self.folder.path}

    def read(
        self, before: str | None = None, extra: StructType = NO_COLUMNS
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot ``before`` a label or run."""
        return self._current(self.live_loads(before), extra)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``. The filter is applied before upserts are resolved."""
        live_loads = self.live_loads()
        return self._current(
            live_loads, NO_COLUMNS, lambda df: semi_join(df, keys, self.key)
        )

    def _current(
        self,
        live_loads: Sequence[Load],
        extra: StructType,
        row_filter: Step = unchanged,
    ) -> DataFrame:
        upserts = [load for load in live_loads[1:] if load.kind == "upsert"]
        if not upserts:
            return row_filter(self.scan(live_loads, extra))
        if not self.key:
            raise ValueError(
                f"{self.folder.path} has upserts and can't be read without its key"
            )
        df = row_filter(self.scan(live_loads, build_schema(extra, LOAD_COLUMN)))
        latest_upserts_df = (
            self.scan(upserts, LOAD_COLUMN)
            .groupBy(*self.key)
            .agg(*aliased_columns(_new="max(load)"))
        )
        current_df = lookup_join(df, latest_upserts_df, self.key).filter(
            "_new IS NULL OR load >= _new"
        )
        return current_df.to(build_schema(self.schema, extra).toNullable())

    def is_streamed(self, name: Sql) -> Sql:
        """Build a predicate for whether a stream starting now should read the load ``name``.

        Excludes loads superseded by a full load and loads aborted before they were committed.
        """
        loads = self.loads()
        committed = {f"load={load.name}" for load in loads}
        uncommitted = [
            folder
            for folder in self.folder.matching(ADDING_LOADS)
            if folder not in committed and self.folder.matching(f"{folder}/[^_.]*")
        ]
        next_load = f"load={loads[-1].number + 1 if loads else 1:09d}"
        if uncommitted and uncommitted[-1] > next_load:
            raise RuntimeError(
                f"finish or repeat the write to {self.folder.child(uncommitted[-1])}"
            )
        start_load = max(
            (load.name for load in loads if load.kind == "full" and not load.merges),
            default="",
        )
        aborted_loads = literals(
            [folder.removeprefix("load=") for folder in uncommitted] or [""]
        )
        return f"{name} >= {literal(start_load)} AND {name} NOT IN ({aborted_loads})"

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the rows added by existing and future loads. Upserts are not included."""
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        read_schema = build_schema(
            select_fields(self.schema, *data_columns), LOAD_COLUMN, self.schema
        )
        df = reader.load(
            self.folder.child(ADDING_LOADS),
            self.file_format,
            read_schema,
            **self._root(),
        )
        return df.filter(self.is_streamed("load")).select(*self.schema.names)

    def unseen(self, rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows that match no stored row on ``join_keys``."""
        live_loads = self.live_loads()
        if not live_loads:
            return rows
        return anti_join(
            rows, self.scan(live_loads, rows.select(*join_keys).schema), join_keys
        )

    def append(self, rows: DataFrame, label: str) -> Load:
        return self._write(rows, "append", label)

    def append_missing(
        self, rows: DataFrame, label: str, join_keys: Sequence[str]
    ) -> Load:
        """Append the rows that match no stored row on ``join_keys``."""
        return self.append(self.unseen(rows, join_keys), label)

    def upsert(self, rows: DataFrame, label: str) -> Load:
        """Upsert ``rows``, replacing all stored rows with matching keys.

        Uses merge-on-read: only ``rows`` are written, and readers filter out superseded rows.
        """
        if not self.key:
            raise ValueError(f"{self.folder.path} has no key to upsert by")
        return self._write(rows, "upsert", label)

    def replace(self, rows: DataFrame, label: str) -> Load:
        return self._write(rows, "full", label)

    def create_from(self, rows: DataFrame) -> "StoredTable":
        """Initialize the table with ``rows``, unless it is already initialized."""
        loads = self.loads()
        if not loads:
            self.replace(rows, INITIAL)
        elif all(load.kind != "full" for load in loads):
            raise ValueError(
                f"{self.folder.path} was added to before it got its first rows"
            )
        return self

    def compact(self) -> None:
        """Rewrite the whole table, including extra columns, as a single load."""
        if len(live_loads := self.live_loads()) > 1:
            self._merge(live_loads, "full", "compaction-")

    def merge_small_loads(self, prefix: str) -> None:
        """Compact the latest loads if they share a kind, a tier and the label ``prefix``.

        Compaction is tiered: a compacted load is only merged with others that cover as many loads.
        This keeps the number of loads to read low, limits write amplification and leaves older
        loads untouched.
        """
        while (
            len(candidates := self.live_loads()[-LOADS_PER_MERGE:]) == LOADS_PER_MERGE
        ):
            merge_groups = {
                (load.label.startswith(prefix), load.kind, load.merges)
                for load in candidates
            }
            if merge_groups != {(True, candidates[0].kind, candidates[0].merges)}:
                return
            if (
                sum(self.folder.size(f"load={load.name}") for load in candidates)
                > MOST_MERGED_BYTES
            ):
                return
            self._merge(candidates, candidates[0].kind, prefix)

    def _merge(self, newest: Sequence[Load], kind: LoadKind, prefix: str) -> None:
        reader = self.spark.read.options(mergeSchema=True, **self._root())
        merged_schema = reader.load(
            [load.path for load in newest], self.file_format
        ).schema
        extra = StructType(
            [
                field
                for field in merged_schema
                if field.name not in ("load", *self.schema.names)
            ]
        )
        num_merged = newest[-1].number - newest[0].number + 1 + newest[0].merges
        self._write(
            self._current(newest, extra),
            kind,
            f"{prefix}upto{newest[-1].number}",
            num_merged,
        )

    def _write(
        self, rows: DataFrame, kind: LoadKind, label: str, num_merged: int = 0
    ) -> Load:
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label may hold letters, digits, '_' and '-' only: {label!r}"
            )
        loads = self.loads()
        load = next((load for load in loads if load.label == label), None)
        if load is None:
            number = loads[-1].number + 1 if loads else 1
            name = (
                f"{number:09d}.{kind}{-num_merged or ''}.{label}.{uuid.uuid4().hex[:8]}"
            )
            load = Load(
                number, kind, label, self.folder.child(f"load={name}"), num_merged
            )
            self._save(rows, load.path)
            self._loads, self._written_at = [*loads, load], self.folder.modified()
        if self.after_write:
            self.after_write(self)
        return load

    def _save(self, rows: DataFrame, path: str) -> None:
        if self.partition_by and self.regroup:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.generated:
            rows = with_columns(rows, **self.generated)
        require_schema(rows, self.schema)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        elif self.partition_by:
            rows = bind_to_session(
                rows, clone_session(rows.sparkSession, _WITHOUT_SORTING)
            )
        options = {
            **self.options,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        rows.write.save(
            path, self.file_format, partitionBy=self.partition_by or None, **options
        )


class TableFolder(Folder):
    """A folder of stored tables. Instances are cached so that callers share the same load state."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._spark = spark
        self._tables: dict[str, StoredTable] = {}

    def table(self, name: str, schema: StructType, **table_options: Any) -> StoredTable:
        if name not in self._tables:
            table = StoredTable(self._spark, self.child(name), schema, **table_options)
            self._tables.setdefault(name, table)
        return self._tables[name]
