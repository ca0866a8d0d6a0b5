"""The shared work folder where a job stores its tables, stream checkpoints and reports."""

import copy
import hashlib
import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.sql import Sql, literal, quoted
from landfall.settings import DEFAULTS, Settings
from landfall.sources.tables import (
    NO_COLUMNS,
    StoredTable,
    TableFolder,
    empty_dataframe,
)

log = logging.getLogger("landfall")


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder shared by all nodes: the checkpoint directory or, if unset, the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


class Workspace:
    """A single job attempt and its work folder. Jobs that share a folder share its tables by name.

    Attributes:
        run: The run id, built from the job name and ``settings.now``. Every attempt reports all
            rows of its run, so a resumed run gives the same result as an uninterrupted one.
        label: The label for this attempt's loads. An attempt works from the current table state,
            not an earlier attempt's planned writes, so it also loads newly arrived input.
    """

    def __init__(self, spark: SparkSession, job: str, settings: Settings = DEFAULTS):
        attempt_id = uuid.uuid4().hex[:12]
        path = (
            settings.work_dir
            or f"{get_shared_folder(spark)}/landfall/{job}-{attempt_id}"
        )
        self.spark = spark
        self.job = job
        self.settings = settings
        self.folder = TableFolder(spark, path)
        self._attempt = attempt_id

    @property
    def run(self) -> str:
        return f"{self.job}-{self.settings.now:%Y%m%dT%H%M%S}"

    @property
    def label(self) -> str:
        return f"{self.run}-{self._attempt}"

    @property
    def schema(self) -> Sql:
        """The quoted name of this workspace's catalog schema."""
        digest = hashlib.sha256(self.folder.uri.encode()).hexdigest()
        return quoted(self.settings.catalog_schema or f"landfall_{digest[:12]}")

    def step(self, job: str, **overrides: Any) -> "Workspace":
        """Return a step's workspace: the same folder, with its own name, checkpoint and reports."""
        step_workspace = copy.copy(self)
        step_workspace.job, step_workspace.settings = job, replace(
            self.settings, **overrides
        )
        return step_workspace

    def table(self, name: str, schema: StructType, **table_options: Any) -> StoredTable:
        return self.folder.table(name, schema, **table_options)

    def keep(self, name: str, df: DataFrame, **table_options: Any) -> DataFrame:
        """Materialize ``df`` as a table, replacing its contents, and return the stored copy."""
        table = self.table(name, df.schema, **table_options)
        return table.scan([table.replace(df, self.label)])

    def own_rows(self, table: StoredTable, extra: StructType = NO_COLUMNS) -> DataFrame:
        """Read the rows this job wrote to a table across all runs, excluding superseded loads."""
        job_loads = [
            load for load in table.live_loads() if load.label.startswith(f"{self.job}-")
        ]
        return table.scan(job_loads, extra)

    def create_schema(self) -> Sql:
        """Create this workspace's catalog schema if it doesn't exist, and return its name."""
        location = literal(f"{self.folder.uri}/catalog")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {location}")
        return self.schema

    def report(self, topic: str, level: int = logging.INFO, **metrics: Any) -> None:
        """Log metrics and write them as a JSON line under ``reports/<job>/<topic>``."""
        self._record(topic, level, [metrics])

    def warn(self, topic: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Log and store a warning for each record, for manual review."""
        self._record(topic, logging.WARNING, records)

    def warn_of_rows(self, topic: str, warnings_df: DataFrame) -> None:
        """Write a warning per row of a DataFrame of any size, and log the count and output path."""
        path = self.folder.child(f"reports/{self.job}/{topic}/{uuid.uuid4().hex}")
        warnings_df.selectExpr(f"{literal(self.label)} AS label", "*").write.json(path)
        if count := self.spark.read.text(path).count():
            log.warning("%s %s: %d cases in %s", self.job, topic, count, path)

    def has_reported(self, topic: str) -> bool:
        return self.folder.contains(f"reports/{self.job}/{topic}")

    def reports(self, topic: str, schema: StructType) -> DataFrame:
        """Read all of this job's reports for ``topic`` from the work folder."""
        if not self.has_reported(topic):
            return empty_dataframe(self.spark, schema)
        path = self.folder.child(f"reports/{self.job}/{topic}")
        return self.spark.read.json(
            path, schema, mode="DROPMALFORMED", recursiveFileLookup=True
        )

    def _record(
        self, topic: str, level: int, records: Iterable[Mapping[str, Any]]
    ) -> None:
        lines = [
            json.dumps(
                {"label": self.label, **record}, default=lambda value: value.isoformat()
            )
            for record in records
        ]
        for line in lines:
            log.log(level, "%s %s: %s", self.job, topic, line)
        if lines:
            name = f"reports/{self.job}/{topic}/{uuid.uuid4().hex}.json"
            self.folder.write_text(name, "\n".join(lines) + "\n")
