"""Convert attendance records between the API, landing, typed and history schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions import fields
from landfall.functions.documents import VARIANT_MAP_TYPE
from landfall.functions.leaves import camel_case, flatten_json_array
from landfall.functions.sql import Sql, let, literals, struct
from landfall.functions.text import matches
from landfall.functions.times import parse_iso_time, parse_month_day_year
from landfall.functions.variants import only_integer, cast_variant, spelling
from landfall.operators.evaluation import evaluate_once, with_columns
from landfall.plans.attendance.pulls import PAGE_KEY, RECORDS_KEY, parse_pages
from landfall.schemas import (
    ATTENDANCE_HISTORY,
    DAY_PARTITION_TEXT,
    FLAT_RECORD,
    PERIOD_ATTENDANCE,
    RECORD_DETAILS,
    RECORD_HEADER,
    RECORD_MEETING,
)

# Matches numbers that variant parsing would reformat: decimals, exponents and negative zero.
_REFORMATTED_NUMBER_PATTERN = r'(?:"\s*+:|[\[,])\s*+(?:-0|-?\d++[.eE])'
# Typed table columns derived from a record's meeting time.
_MEETING_COLUMNS = (
    "section_id",
    "room_number",
    "period_from",
    "period_to",
    "start_time",
    "end_time",
)
_MEETING_ARRAY_FIELDS = ("semesterNumbers", "teachers", "markingPeriods")
# Declared fields in parse order. Nested keys are sorted because variants sort object keys.
_EXPECTED_LEAF_FIELDS = [
    name.lower()
    for name in (
        *RECORD_HEADER.names,
        *(f"meetingTime_{key}" for key in sorted(RECORD_MEETING.names)),
        *RECORD_DETAILS.names,
    )
]


def _leaves(record: Sql) -> Sql:
    """Flatten a record two levels deep into an array of ``name`` and ``text`` structs."""

    def build_leaf(name: Sql, value: Sql) -> Sql:
        return struct(name=f"lower({name})", text=spelling(value))

    path = "concat(_top.key, '_', _sub.key)"
    nested_entries = f"map_entries({cast_variant('_top.value', VARIANT_MAP_TYPE)})"
    nested_leaves = (
        f"transform({nested_entries}, _sub -> {build_leaf(path, '_sub.value')})"
    )
    top_level_leaf = f"array({build_leaf('_top.key', '_top.value')})"
    leaf_arrays = f"transform(map_entries({record}), _top -> coalesce({nested_leaves}, {top_level_leaf}))"
    return f"flatten({leaf_arrays})"


def _split_declared_and_extra_fields(leaves: Sql) -> Sql:
    """Split leaves into ``texts`` (declared fields, in expected order) and ``extra_fields``.

    Most records have exactly the declared fields in that order and skip the lookup by name.
    For the rest, duplicate field names resolve to the last occurrence.
    """
    declared_names = literals(_EXPECTED_LEAF_FIELDS)
    value_lookup = "get(_last_first, int(array_position(_names, _name)) - 1).text"
    is_extra = f"_leaf.name NOT IN ({declared_names}) AND array_position(_names, _leaf.name) = _index + 1"
    split_fields = struct(
        texts=f"transform(array({declared_names}), _name -> {value_lookup})",
        extra_fields=f"map_from_entries(filter(_last_first, (_leaf, _index) -> {is_extra}))",
    )
    slow_path = let(
        "_last_first",
        "reverse(_leaves)",
        let("_names", "_last_first.name", split_fields),
    )
    fast_path = struct(texts="_leaves.text", extra_fields="map()")
    return let(
        "_leaves",
        leaves,
        f"IF(_leaves.name = array({declared_names}), {fast_path}, {slow_path})",
    )


def parse_records(pages: DataFrame) -> DataFrame:
    """Parse each page's ``records``; ``respelt`` flags pages where numbers may be reformatted."""
    return parse_pages(pages, VARIANT_MAP_TYPE).selectExpr(
        *PAGE_KEY,
        "is_readable",
        "records",
        f"{matches('body', _REFORMATTED_NUMBER_PATTERN)} AS respelt",
    )


def _select_flat_columns(
    records: DataFrame, leaves: Sql, *extra_exprs: Sql
) -> DataFrame:
    split_fields = _split_declared_and_extra_fields(leaves)
    columns = {
        name: f"parts.texts[{_EXPECTED_LEAF_FIELDS.index(name)}]"
        for name in FLAT_RECORD.names
    }
    return (
        evaluate_once(records, parts=split_fields, record_id=only_integer("record.id"))
        .selectExpr(
            "*",
            f"split(string({parse_month_day_year(columns['date'])}), '-') AS pieces",
        )
        .selectExpr(
            *PAGE_KEY,
            "IF(record IS NULL, NULL, place + 1) AS record_no",
            *(f"{expr} AS {name}" for name, expr in columns.items()),
            "record_id",
            "parts.extra_fields",
            *(
                f"pieces[{index}] AS {name}"
                for index, name in enumerate(DAY_PARTITION_TEXT.names)
            ),
            "is_readable",
            *extra_exprs,
        )
    )


def flatten_records(parsed_pages: DataFrame) -> DataFrame:
    """Flatten each fetched record into the ``FLAT_TEXT`` columns plus its page's ``is_readable``.

    An empty page yields one row with a null ``record_no``. Fields outside the declared schema
    go to ``extra_fields``. ``record_id`` is set only if the source ID is an integer.
    The partition columns are null unless the date is a valid ``MM-DD-YYYY`` date.

    This runs entirely in the JVM, where variants sort keys and reformat numbers, and the SQL
    flattens only two levels. Records that may be affected are flagged ``is_odd`` and require
    :func:`flatten_records_lossless`.
    """
    records = parsed_pages.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) (place, record)"
    )
    has_object = (
        "contains(concat_ws('', parts.texts, map_values(parts.extra_fields)), '{')"
    )
    return _select_flat_columns(
        records, _leaves("record"), f"respelt OR {has_object} AS is_odd"
    )


def flatten_records_lossless(pages: DataFrame) -> DataFrame:
    """Flatten like :func:`flatten_records`, but in Python, to any depth and preserving raw values."""
    flattened_col = flatten_json_array("body", RECORDS_KEY).alias("walked")
    records = (
        parse_pages(pages, VARIANT_MAP_TYPE)
        .select("*", flattened_col)
        .selectExpr(
            "*", "posexplode_outer(arrays_zip(records, coalesce(walked, array())))"
        )
        .select(*PAGE_KEY, "is_readable", "pos", "col.*")
        .toDF(*PAGE_KEY, "is_readable", "place", "record", "walked")
    )
    leaves = "CAST(map_entries(walked) AS array<struct<name: string, text: string>>)"
    return _select_flat_columns(records, leaves)


def _build_typed_columns(**overrides: Sql) -> dict[str, Sql]:
    """Build a cast expression for each column of the typed schema.

    Columns not in ``overrides`` read from the source column of the same name without underscores.
    """
    source_exprs = {
        name: name.replace("_", "") for name in PERIOD_ATTENDANCE.names
    } | overrides
    return {
        name: f"try_cast({expr} AS {PERIOD_ATTENDANCE[name].dataType.simpleString()}) AS {name}"
        for name, expr in source_exprs.items()
    }


def landed_to_typed(landed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert landed records (typed or all-string) to the typed schema plus the ``keep`` columns."""
    columns = _build_typed_columns(
        attendance_date=parse_month_day_year("date"),
        created_on=parse_iso_time("createdon"),
        modified_on=parse_iso_time("modifiedon"),
        **{name: "meetingtime_" + name.replace("_", "") for name in _MEETING_COLUMNS},
    )
    return landed.selectExpr(*columns.values(), *keep)


def build_history_to_typed_exprs(column_names: Sequence[str]) -> tuple[Sql, list[Sql]]:
    """Return SQL for a history row's parsed ``meeting`` struct and the requested typed columns.

    ``meeting`` must be added first, because the column expressions reference it.
    """
    meeting_fields = {
        name: fields.typed_field(camel_case(name), PERIOD_ATTENDANCE[name].dataType)
        for name in _MEETING_COLUMNS
        if name in column_names
    }
    columns = _build_typed_columns(
        attendance_date="date",
        **{name: f"{name}(date)" for name in DAY_PARTITION_TEXT.names},
        **{name: f"meeting.{name}" for name in meeting_fields},
    )
    return fields.extract_fields("meetingtime", meeting_fields), [
        columns[name] for name in column_names
    ]


def history_to_typed(history: DataFrame) -> DataFrame:
    """Convert history rows to the typed schema."""
    meeting_expr, columns = build_history_to_typed_exprs(PERIOD_ATTENDANCE.names)
    return evaluate_once(history, meeting=meeting_expr).selectExpr(*columns)


def with_parsed_times(landed: DataFrame) -> DataFrame:
    """Parse ``date`` and ``modifiedon`` in landed records; unparseable values become null."""
    parsed = evaluate_once(
        landed,
        _date=parse_month_day_year("date"),
        _modified=parse_iso_time("modifiedon"),
    )
    return with_columns(parsed, date="_date", modifiedon="_modified").drop(
        "_date", "_modified"
    )


def _build_meeting_json() -> Sql:
    """Serialize the landed ``meetingtime_`` columns as a JSON object, or null if all are null."""
    field_exprs = {key: f"meetingtime_{key.lower()}" for key in RECORD_MEETING.names}
    has_value = " OR ".join(f"{column} IS NOT NULL" for column in field_exprs.values())
    for key in _MEETING_ARRAY_FIELDS:
        # Landed arrays may use single quotes, which Spark's lenient JSON parser accepts.
        parsed_array = (
            f"to_variant_object(from_json({field_exprs[key]}, 'array<variant>'))"
        )
        field_exprs[key] = (
            f"coalesce({parsed_array}, CAST({field_exprs[key]} AS variant))"
        )
    return f"IF({has_value}, to_json({struct(**field_exprs)}, map('ignoreNullFields', 'false')), NULL)"


def landed_to_history(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert :func:`with_parsed_times` output to the history schema plus the ``keep`` columns."""
    aligned = with_columns(
        parsed, createdon=parse_iso_time("createdon"), meetingtime=_build_meeting_json()
    )
    return aligned.selectExpr(*ATTENDANCE_HISTORY.names, *keep)
