"""Deployment settings: reference time, work directory, secrets and streaming options."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, like all timestamps in this package."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs. The defaults match the December 2025 sample snapshot.

    Attributes:
        now: UTC reference time for report lookback windows. It also identifies a batch run: a job
            marks rows loaded with this ``now`` as new.
        cutover: First day on which the typed attendance table replaces the history table.
        work_dir: Shared directory for tables, checkpoints and reports. If unset, each run gets
            a new directory under ``spark.checkpoint.dir``.
        catalog_schema: Schema for registered tables and views. If unset, it is named after
            the work directory.
        environment: Deployment name recorded on ingested rows.
        accepted_secrets: Shared secrets that authenticate an alert sender.
        continuous: Keep streams running. Otherwise they process the available data and stop.
        trigger_seconds: Trigger interval for continuous streams. If unset, each uses its default.
        max_batch_bytes: Maximum input size per micro-batch; the rest is deferred to the next one.
            If unset, it scales with the number of cores.
        max_file_delay: Maximum file age relative to a stream's newest file. Older files are no
            longer tracked and are skipped if they arrive late. If unset, every file is read.
        state_partitions: Number of state store partitions, which is fixed when a stream first
            starts. Defaults to the session's shuffle partition count.
        write_attempts: Maximum attempts per micro-batch before the stream stops.
        retry_seconds: Backoff before the first retry; it doubles on each subsequent retry.
    """

    now: datetime = datetime(2025, 12, 19, 18)
    cutover: date = date(2025, 12, 9)
    work_dir: str | None = None
    catalog_schema: str | None = None
    environment: str = "production"
    accepted_secrets: tuple[str, ...] = field(
        default=("example-secret-a", "example-secret-b"), repr=False
    )
    continuous: bool = False
    trigger_seconds: int | None = None
    max_batch_bytes: int | None = None
    max_file_delay: timedelta | None = None
    state_partitions: int | None = None
    write_attempts: int = 3
    retry_seconds: float = 1.0

    @property
    def today(self) -> date:
        return self.now.date()

    def midnight(self, days_ago: int = 0) -> datetime:
        """Return the start of the day ``days_ago`` days before ``today``."""
        return datetime.combine(self.today - timedelta(days=days_ago), time.min)


DEFAULTS = Settings()
