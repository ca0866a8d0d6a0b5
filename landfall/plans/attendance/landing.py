"""Land fetched records in ``year=/month=/day=`` partitions and quarantine invalid data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from landfall.functions.sql import aliased_columns
from landfall.operators.evaluation import cached, run_concurrently, collect_aggregates
from landfall.operators.joins import anti_join, semi_join
from landfall.operators.ranking import first_per_key
from landfall.plans.attendance import pulls
from landfall.plans.attendance.pulls import PAGE_KEY, PULL_KEY
from landfall.plans.attendance.records import (
    flatten_records_lossless,
    flatten_records,
    parse_records,
)
from landfall.schemas import ATTENDANCE_PAGES, FETCH_LEDGER, PAGE_RECORD, select_fields
from landfall.sources.stages import landed_json_table, landed_records
from landfall.sources.tables import StoredTable
from landfall.sources.workspace import Workspace

_IS_RECORD = "record_no IS NOT NULL"
_IS_DATED = "year IS NOT NULL"


def rejected_records(work: Workspace) -> StoredTable:
    return work.table("rejected_records", landed_records(work.folder).schema)


def failed_pulls(work: Workspace) -> StoredTable:
    return work.table("failed_pulls", ATTENDANCE_PAGES)


def ledger_table(work: Workspace) -> StoredTable:
    return work.table("fetch_ledger", FETCH_LEDGER)


def _count_page_copies(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*PAGE_KEY).agg(*aliased_columns(copies="count(*)"))


@contextmanager
def _deduplicate_pages(pages: DataFrame, counts: DataFrame) -> Iterator[DataFrame]:
    """Yield deduplicated pages. If duplicates are few, unique pages' bodies are not shuffled."""
    with cached(counts.filter("copies > 1")) as duplicate_keys_df:
        deduplicated_df = semi_join(pages, duplicate_keys_df, PAGE_KEY).dropDuplicates(
            PAGE_KEY
        )
        yield anti_join(pages, duplicate_keys_df, PAGE_KEY).unionByName(deduplicated_df)


@contextmanager
def unhandled(
    pages: DataFrame, work: Workspace, unit: Sequence[str] = PULL_KEY
) -> Iterator[DataFrame | None]:
    """Yield all pages of each ``unit`` group with a page this job has not processed, or None.

    Pages are compared by key only. Keys are marked as processed when the block exits successfully.
    """
    checkpoint_table = work.table(
        f"handled_pages/{work.job}", select_fields(ATTENDANCE_PAGES, *PAGE_KEY)
    )
    pages = pulls.filter_school_pages(pages)
    with ExitStack() as stack:
        if checkpoint_table.loads():
            pending_keys_df = (
                checkpoint_table.unseen(pages.drop("body"), PAGE_KEY)
                .select(*unit)
                .distinct()
            )
            pages = semi_join(pages, stack.enter_context(cached(pending_keys_df)), unit)
        counts_df = stack.enter_context(cached(_count_page_copies(pages)))
        if checkpoint_table.loads() and counts_df.isEmpty():
            yield None
            return
        yield stack.enter_context(_deduplicate_pages(pages, counts_df))
        checkpoint_table.append_missing(counts_df.drop("copies"), work.label, PAGE_KEY)


@contextmanager
def _flatten_and_cache(parsed: DataFrame, pages: DataFrame) -> Iterator[DataFrame]:
    """Yield cached, flattened records. Only pages with irregular records are reparsed."""
    with cached(flatten_records(parsed)) as flattened_df:
        irregular_df = flattened_df.filter("is_odd")
        records_df = flattened_df.drop("is_odd")
        if not irregular_df.count():
            yield records_df
            return
        with cached(
            flatten_records_lossless(semi_join(pages, irregular_df, PAGE_KEY))
        ) as reparsed_df:
            yield anti_join(records_df, reparsed_df, PAGE_KEY).unionByName(reparsed_df)


def _append_new_records(
    table: StoredTable, records: DataFrame, work: Workspace
) -> None:
    table.append_missing(records.drop("is_readable"), work.label, PAGE_RECORD.names)


def _quarantine_failures(
    rejected: DataFrame, failed_pages: DataFrame, work: Workspace
) -> None:
    """Write rejected records and the pages of failed pulls, skipping rows already stored."""
    run_concurrently(
        work.spark,
        lambda: _append_new_records(rejected_records(work), rejected, work),
        lambda: failed_pulls(work).append_missing(failed_pages, work.label, PAGE_KEY),
    )


def copy_to_json(work: Workspace) -> None:
    """Write a JSON copy of each load of landed records that does not have one yet."""
    source_table = landed_records(work.folder)
    json_table = landed_json_table(work.folder)
    copied_labels = {load.label for load in json_table.loads()}
    for load in source_table.loads():
        if load.label not in copied_labels:
            json_table.append(source_table.scan([load]), load.label)


def land_new_days(
    pages: DataFrame, landed_df: DataFrame, work: Workspace
) -> dict[str, int]:
    """Land new successful pulls, skipping dates already landed for the same school.

    ``landed_df`` holds the ``schoolid`` and ``date`` of records landed elsewhere. Returns
    the school count for each outcome, and the new and skipped record counts.
    """
    landing_table = landed_records(work.folder)
    with unhandled(pages, work) as pages:
        if pages is None:
            return {"schools": 0}
        # Exclude the current pulls so their earlier pages don't cause late pages to be skipped.
        other_pull_dates_df = anti_join(
            landing_table.read().selectExpr(*PULL_KEY, "date").distinct(),
            pages,
            PULL_KEY,
        )
        landed_dates_df = landed_df.selectExpr("schoolid", "date").union(
            other_pull_dates_df.drop("run_at")
        )
        with (
            _flatten_and_cache(parse_records(pages), pages) as flattened_df,
            cached(
                pulls.count_by_pull_and_date(flattened_df, landed_dates_df)
            ) as daily_counts_df,
        ):
            failed_df = daily_counts_df.filter("NOT is_readable")
            new_days_df = anti_join(
                daily_counts_df.filter("NOT is_landed"), failed_df, PULL_KEY
            )
            new_df = semi_join(
                flattened_df.filter(_IS_DATED), new_days_df, [*PULL_KEY, "date"]
            )
            undated_df = anti_join(
                flattened_df.filter(f"{_IS_RECORD} AND NOT {_IS_DATED}"),
                failed_df,
                PULL_KEY,
            )
            runs_df = pulls.summarize_run_outcomes(daily_counts_df).drop("run_at")
            *_, metrics = run_concurrently(
                work.spark,
                lambda: _append_new_records(landing_table, new_df, work),
                lambda: _quarantine_failures(
                    undated_df, semi_join(pages, failed_df, PULL_KEY), work
                ),
                lambda: collect_aggregates(
                    runs_df,
                    **{name: f"nvl(sum({name}), 0)" for name in runs_df.columns},
                ),
            )
        copy_to_json(work)
        return metrics


@contextmanager
def identified(
    pages: DataFrame, work: Workspace
) -> Iterator[tuple[DataFrame, Callable[[], int]]]:
    """Yield successful pulls' records that have a date and an integer id, plus a callback.

    The callback quarantines invalid records and failed pulls, and returns the failed pull count.
    """
    is_valid = f"({_IS_DATED} AND record_id IS NOT NULL)"
    with (
        _flatten_and_cache(parse_records(pages), pages) as flattened_df,
        cached(
            flattened_df.filter("NOT is_readable").selectExpr(*PULL_KEY).distinct()
        ) as failed_df,
    ):
        records_df = anti_join(
            flattened_df.filter(_IS_RECORD), failed_df, PULL_KEY
        ).drop("is_readable")

        def quarantine() -> int:
            _quarantine_failures(
                records_df.filter(f"NOT {is_valid}"),
                semi_join(pages, failed_df, PULL_KEY),
                work,
            )
            return failed_df.count()

        yield records_df.filter(is_valid), quarantine


def land_identified_records(pages: DataFrame, work: Workspace) -> int:
    """Land the :func:`identified` records from new pulls and return the failed pull count."""
    with unhandled(pages, work) as pages:
        if pages is None:
            return 0
        with identified(pages, work) as (valid_df, quarantine):
            landing_table = landed_records(work.folder)
            return run_concurrently(
                work.spark,
                quarantine,
                lambda: _append_new_records(landing_table, valid_df, work),
            )[0]


def land_pending_schools(pages: DataFrame, work: Workspace) -> dict[str, int]:
    """Land the earliest successful pull of each school not in the ledger, then update the ledger.

    A school whose pulls all failed is not recorded, so a later pull can complete it.
    Returns how many pending schools had new pulls, and how many of them were completed.
    """
    ledger = ledger_table(work)
    with unhandled(anti_join(pages, ledger.read(), ["school_id"]), work) as pages:
        if pages is None:
            return {"pending": 0, "completed": 0}
        with (
            cached(parse_records(pages)) as parsed_df,
            cached(pulls.summarize_pulls(parsed_df)) as pull_summary_df,
        ):
            schools_df = pull_summary_df.groupBy("school_id").agg(
                *aliased_columns(is_done="bool_or(is_good)")
            )
            first_successful_df = first_per_key(
                pull_summary_df.filter("is_good"), ["school_id"], ["run_at"]
            )
            failed_pages_df = semi_join(
                pages, pull_summary_df.filter("NOT is_good"), PULL_KEY
            )
            with _flatten_and_cache(
                semi_join(parsed_df, first_successful_df, PULL_KEY), pages
            ) as flattened_df:
                undated_df = flattened_df.filter(f"{_IS_RECORD} AND NOT {_IS_DATED}")
                *_, metrics = run_concurrently(
                    work.spark,
                    lambda: _append_new_records(
                        landed_records(work.folder),
                        flattened_df.filter(_IS_DATED),
                        work,
                    ),
                    lambda: _quarantine_failures(undated_df, failed_pages_df, work),
                    lambda: collect_aggregates(
                        schools_df, pending="count(*)", completed="count_if(is_done)"
                    ),
                )
            entries_df = first_successful_df.selectExpr(
                "school_id", "run_at AS completed_at", "records"
            )
            ledger.append(entries_df, work.label)
        return metrics
