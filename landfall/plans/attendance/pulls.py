"""Parse and validate pages fetched from the attendance API.

A *pull* is the set of pages fetched for one school in one run. It is *successful* if every page
has HTTP status 200 and a JSON body. A body is an array of records, or an object containing one.
"""

from pyspark.sql import DataFrame

from landfall.functions.conversions import to_bigint, to_double
from landfall.functions.documents import EMPTY_STRUCT_TYPE, is_json, parse_document
from landfall.functions.sql import aliased_columns, struct
from landfall.functions.text import matches
from landfall.functions.variants import only_integer, spelling
from landfall.operators.evaluation import evaluate_once
from landfall.operators.joins import flag_present, lookup_join, hide_partitioning

PULL_KEY = ["school_id", "run_at"]
PAGE_KEY = [*PULL_KEY, "page"]
RECORDS_KEY = "periodAttendanceList"

_PAGING_SCHEMA = "struct<pageCount: string, totalPages: string, totalCount: string>"
_RECORD_COUNT = "bigint(size(array_compact(records)))"


def filter_school_pages(pages: DataFrame) -> DataFrame:
    """Return pages with a valid school ID; the API uses null and 0 for a missing school."""
    return pages.filter("school_id != 0")


def parse_pages(pages: DataFrame, record_schema: str) -> DataFrame:
    """Parse school page bodies into ``is_readable``, ``is_list``, ``paging`` and ``records``.

    Elements that are not JSON objects become nulls in ``records``, preserving positions.
    """
    array_schema = f"array<{record_schema}>"
    response_schema = (
        f"struct<{RECORDS_KEY}: {array_schema}, pagingInfo: {_PAGING_SCHEMA}>"
    )
    is_list = matches("body", r"\A\s*\[")
    parsed = evaluate_once(
        filter_school_pages(pages),
        bare=f"IF(http_status = 200 AND {is_list}, {parse_document('body', array_schema)}, NULL)",
        answer=f"IF(http_status = 200 AND NOT {is_list}, {parse_document('body', response_schema)}, NULL)",
    )
    is_json_body = f"bare IS NOT NULL OR answer IS NOT NULL OR {is_json('body')}"
    return parsed.selectExpr(
        *PAGE_KEY,
        "page_size",
        "body",
        f"http_status = 200 AND ({is_json_body}) AS is_readable",
        "bare IS NOT NULL AS is_list",
        "answer.pagingInfo AS paging",
        f"coalesce(bare, answer.{RECORDS_KEY}, array()) AS records",
    )


def simulate_pagination(pages: DataFrame) -> DataFrame:
    """Return each pull's stop page and stop reason for a client paginating from page 1.

    Each page also emits the next page and page 1 as candidates. Candidates that were never
    fetched are marked ``missing``, so ``min`` finds the stop page without sorting each pull.
    """
    last_page = to_double("coalesce(paging.pageCount, paging.totalPages)")
    stop_reason = f"""CASE
        WHEN NOT is_readable THEN 'failed'
        WHEN {_RECORD_COUNT} = 0 THEN 'empty'
        WHEN NOT is_list AND page >= coalesce({last_page}, 1) THEN 'last'
        WHEN is_list AND {_RECORD_COUNT} < page_size THEN 'short' END"""
    candidate_pages = (
        parse_pages(pages, EMPTY_STRUCT_TYPE)
        .select(
            *PULL_KEY,
            *aliased_columns(
                own="bigint(page)", records=_RECORD_COUNT, reason=stop_reason
            ),
        )
        .selectExpr("*", "explode(array(own, own + 1, 1)) AS page")
        .filter("page >= 1 AND run_at IS NOT NULL")
        .groupBy(*PAGE_KEY)
        .agg(
            *aliased_columns(
                size="max(IF(page = own, records, NULL))",
                stop="IF(bool_or(page = own), max(IF(page = own, reason, NULL)), 'missing')",
            )
        )
    )
    stop_pages = candidate_pages.groupBy(*PULL_KEY).agg(
        *aliased_columns(
            stop_page="int(min(IF(stop IS NULL, NULL, page)))", pages="count(size)"
        )
    )
    return (
        hide_partitioning(
            lookup_join(candidate_pages, stop_pages, PULL_KEY, "inner"), PULL_KEY
        )
        .filter("page <= stop_page")
        .groupBy(*PULL_KEY, "stop_page")
        .agg(
            *aliased_columns(
                stop_reason="max(stop)",
                records="coalesce(sum(size), 0)",
                ignored_pages="max(pages) - count(size)",
            )
        )
    )


def _extract_record_keys(pages: DataFrame) -> DataFrame:
    """Return distinct pages with their record ``ids``, ``dates`` and API-reported ``total``.

    These values are extracted before deduplication to avoid shuffling the response bodies.
    """
    return (
        parse_pages(pages, "struct<id: variant, date: variant>")
        .selectExpr(
            *PAGE_KEY,
            "is_readable",
            f"{to_bigint('paging.totalCount')} AS total",
            f"transform(array_compact(records), _it -> {only_integer('_it.id')}) AS ids",
            f"transform(array_compact(records), _it -> {spelling('_it.date')}) AS dates",
        )
        .distinct()
    )


def extract_record_dates(pages: DataFrame) -> DataFrame:
    """Return each record's ``date``. An empty page yields one row with a null ``record_no``."""
    return _extract_record_keys(pages).selectExpr(
        *PAGE_KEY, "is_readable", "posexplode_outer(dates) AS (record_no, date)"
    )


def check_completeness(pages: DataFrame) -> DataFrame:
    """Check whether each pull's distinct record count matches the total reported by the API.

    Each page is exploded into one page-level row, one row per ID and one per date, so a single
    aggregation deduplicates both IDs and dates without collecting a pull's IDs in one partition.
    """
    page_row = struct(id="bigint(NULL)", date="string(NULL)", pages="1")
    id_rows = (
        f"transform(ids, _id -> {struct(id='_id', date='string(NULL)', pages='0')})"
    )
    date_rows = f"transform(array_distinct(dates), _on -> {struct(id='NULL', date='_on', pages='0')})"
    return (
        _extract_record_keys(pages)
        .selectExpr("*", "size(ids) AS size")
        .selectExpr("*", f"inline(concat(array({page_row}), {id_rows}, {date_rows}))")
        .groupBy(*PULL_KEY, "id", "date")
        .agg(
            *aliased_columns(
                all_pages="sum(pages)",
                unreadable="sum(IF(is_readable, 0, pages))",
                records="sum(pages * size)",
                announced="max(total)",
            )
        )
        .groupBy(*PULL_KEY)
        .agg(
            *aliased_columns(
                pages="sum(all_pages)",
                failed_pages="sum(unreadable)",
                fetched="sum(records)",
                distinct_ids="count(id)",
                total_count="max(announced)",
                is_complete="count(id) = max(announced)",
                dates="sort_array(collect_list(date))",
            )
        )
    )


def count_records_by_date(pages: DataFrame) -> DataFrame:
    """Count records and distinct schools per run and raw date string."""
    return (
        extract_record_dates(pages)
        .filter("record_no IS NOT NULL")
        .groupBy("run_at", "date")
        .agg(*aliased_columns(records="count(*)", schools="count(DISTINCT school_id)"))
    )


def summarize_pulls(parsed_pages: DataFrame) -> DataFrame:
    """Aggregate deduplicated parsed pages into an ``is_good`` flag and ``records`` count per pull."""
    agg_exprs = aliased_columns(
        is_good="bool_and(is_readable)", records=f"sum({_RECORD_COUNT})"
    )
    return parsed_pages.groupBy(*PULL_KEY).agg(*agg_exprs)


def count_by_pull_and_date(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Count ``records`` per pull and raw date string, flagging landed dates with ``is_landed``.

    ``records`` has the schema of :func:`extract_record_dates`; ``landed`` must contain
    ``schoolid`` and ``date``.
    """
    daily_counts = records.groupBy(*PULL_KEY, "date").agg(
        *aliased_columns(
            is_readable="bool_and(is_readable)", records="count(record_no)"
        )
    )
    landed_keys = landed.selectExpr("schoolid AS school_id", "date")
    return flag_present(daily_counts, landed_keys, ["school_id", "date"], "is_landed")


def summarize_run_outcomes(daily_counts: DataFrame) -> DataFrame:
    """Classify each pull from :func:`count_by_pull_and_date` and aggregate outcomes per run."""
    pulls = daily_counts.groupBy(*PULL_KEY).agg(
        *aliased_columns(
            is_good="bool_and(is_readable)",
            new="sum(IF(is_landed, 0, records))",
            skipped="sum(IF(is_landed, records, 0))",
        )
    )
    return pulls.groupBy("run_at").agg(
        *aliased_columns(
            schools="count(*)",
            with_data="count_if(is_good AND new > 0)",
            without_data="count_if(is_good AND new + skipped = 0)",
            all_skipped="count_if(is_good AND new = 0 AND skipped > 0)",
            failed="count_if(NOT is_good)",
            new_records="sum(IF(is_good, new, 0))",
            skipped_records="sum(IF(is_good, skipped, 0))",
        )
    )
