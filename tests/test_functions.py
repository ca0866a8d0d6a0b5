"""Test scalar expressions against plain Python. Malformed inputs are synthetic and intentional."""

import gzip
import json
import random
from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from landfall.functions import (
    conversions,
    documents,
    encoding,
    fields,
    text,
    times,
    variants,
)
from landfall.functions.leaves import json_leaves, snake_case
from landfall.functions.numbers import fahrenheit
from landfall.functions.sql import literal
from tests.support import models
from tests.support.awkward import DST_OVERLAP_TIME, DST_GAP_TIME

SCALARS = st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.text()
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(build_expr, values, value_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {value_type}"
        )
        expr = build_expr("value")
        result_df = df.selectExpr(expr) if isinstance(expr, str) else df.select(expr)
        return [result for (result,) in result_df.coalesce(1).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_cases(build_expr, cases, value_type="string"):
        assert dict(zip(cases, apply(build_expr, cases, value_type))) == cases

    return assert_cases


def test_json_validation_matches_python_parser(apply):
    texts = [
        '{"a":1,}',
        "[1,]",
        "NaN",
        '{"a":Infinity}',
        "01",
        "1.",
        "+1",
        '"\t"',
        '"\\x"',
    ]
    texts += [
        "{a:1}",
        "{} //",
        "1,2",
        '1,"b":2',
        "{}}}",
        '{}},"parts":{"x":{}',
        "\ufeff{}",
    ]
    texts += ["", " ", None]
    rng = random.Random(7)
    valid_json = ' {"a": {"b": [1.5e3, "x\\"é", null]}, "c": [{"d": true}]}\n'
    for _ in range(3000):
        index = rng.randrange(len(valid_json))
        token = rng.choice(['"', "{", "}", "[", "]", ",", ":", "1", " ", "", "\\"])
        texts.append(
            valid_json[:index] + token + valid_json[index + rng.randrange(3) :]
        )
    parsed = [models.parse(candidate) for candidate in texts]
    is_object_flags = [isinstance(value, dict) for value in parsed]

    assert apply(documents.is_json, texts) == [
        value is not models.INVALID for value in parsed
    ]
    assert apply(documents.is_json_object, texts) == is_object_flags
    field_specs = {"b": fields.text("a.b[0].z"), "d": fields.text("c[0].d")}
    extracted = apply(lambda value: fields.extract_fields(value, field_specs), texts)
    assert [row is not None for row in extracted] == is_object_flags
    expected = [
        models.to_text(models.get_nested(value, "c", 0, "d")) for value in parsed
    ]
    assert [row and row.d for row in extracted] == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(VALUES, min_size=30, max_size=30), st.booleans())
def test_extract_fields_round_trips_json_and_text(apply, values, ensure_ascii):
    values = [*values, "{}", "[1]", "1.5E7", 12345678.5, ["{"], {"k": "["}]
    texts = [
        json.dumps({"a": value, "b": value}, ensure_ascii=ensure_ascii)
        for value in values
    ]
    field_specs = {"json": fields.json("a"), "text": fields.text("b")}
    extracted = apply(lambda value: fields.extract_fields(value, field_specs), texts)
    assert [json.loads(row.json or "null") for row in extracted] == values
    assert [row.text for row in extracted] == list(map(models.to_text, values))


def test_extract_fields_preserves_string_with_escaped_brace(apply):
    extracted = apply(
        lambda value: fields.extract_fields(value, {"a": fields.json("a")}),
        ['{"a": "\\u007b}"}'],
    )
    assert extracted[0].a == '"{}"'


def test_extract_fields_rejects_conflicting_paths():
    with pytest.raises(ValueError, match="a.b"):
        fields.extract_fields("body", {"x": fields.text("a"), "y": fields.text("a.b")})


def test_variant_kind_matches_json_literal_type(check):
    cases = {
        "1": "int",
        "-0": "int",
        str(10**25): "int",
        "1.0": "float",
        "100.00": "float",
    }
    cases |= {"1e2": "float", '"1"': "str", "true": "bool", "[]": "list", "{}": "dict"}
    check(
        lambda value: variants.kind(documents.parse_variant(value)),
        cases | {"null": "null"},
    )


def test_drop_string_field_removes_top_level_key_only(apply):
    texts = ['{"key":"s"}', '{ "key" : "a\\"b" , "n": 21.0}', '{"n":1 ,\n"key":"s"\n}']
    texts += [
        '{"in":{"key":"kept"},"key":"s"}',
        '{"in":{"key":"kept"},"k\\u0065y":"s"}',
    ]
    texts += ['{"note":"\\"key\\":\\"x\\",","key":"s"}']
    cleaned = apply(lambda value: documents.drop_string_field(value, "key"), texts)
    expected = [
        {k: v for k, v in json.loads(raw).items() if k != "key"} for raw in texts
    ]
    assert list(map(json.loads, cleaned)) == expected
    assert "21.0" in cleaned[1]


def test_set_json_field_adds_or_replaces_key(apply):
    texts = ["{}", "\t{\n} ", '\t{ "a": "}"}', '{"at": 1, "b": {"at": 2}}', '{"at": 1}']
    updated = apply(lambda value: documents.set_json_field(value, "at", "'now'"), texts)
    assert list(map(json.loads, updated)) == [
        json.loads(raw) | {"at": "now"} for raw in texts
    ]


def test_parse_iso_time_converts_to_utc_and_returns_null_if_invalid(check):
    noon = datetime(2025, 12, 15, 12)
    valid = [
        "2025-12-15T12:00:00",
        "2025-12-15 12:00:00.0Z",
        "2025-12-15T17:30:00+05:30",
    ]
    valid += ["2025-12-15T07:00:00-0500", "2025-12-16T01:00:00+13"]
    invalid = [
        "2025-12-15",
        "2025-02-30T12:00:00",
        "2025-12-15T24:00:00",
        "2025-12-15T12:00:60Z",
    ]
    invalid += [
        "2025-12-15T12:00:00ZZ",
        "2025-12-15T12:00:00 CET",
        "2025-12-15T12:00:00\n",
        "now",
    ]
    invalid += [
        "2025-12-15T12:00:00.1234567",
        "2025-1-5T1:00:00",
        "0000-01-01T00:00:00",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    check(
        times.parse_iso_time,
        cases | {t.isoformat(): t for t in (DST_GAP_TIME, DST_OVERLAP_TIME)},
    )


def test_iso_text_uses_microsecond_precision(check):
    timestamps = [
        DST_GAP_TIME,
        datetime(2025, 1, 2, 3, 4, 5, 120000),
        datetime(999, 1, 1),
    ]
    cases = {ts: ts.isoformat(timespec="microseconds") + "Z" for ts in timestamps}
    check(times.iso_text, cases, "timestamp_ntz")


def test_parse_month_day_year_requires_valid_zero_padded_dates(check):
    invalid = [
        "2-9-2024",
        "02-29-2025",
        "13-01-2025",
        "2025-01-02",
        " 01-02-2025",
        "01-01-0000",
    ]
    check(
        times.parse_month_day_year,
        dict.fromkeys(invalid) | {"02-29-2024": date(2024, 2, 29)},
    )


def test_epoch_seconds_are_rounded_to_milliseconds(check):
    cases = {
        1.0006: datetime(1970, 1, 1, 0, 0, 1, 1000),
        -1.0: datetime(1969, 12, 31, 23, 59, 59),
    }
    check(times.from_epoch_seconds, cases | {1e12: None, 1e300: None}, "double")


def test_type_conversions_are_strict(check):
    invalid = dict.fromkeys(["", "x", "NaN", "Infinity", "1d", "0x1", "١", None])
    check(conversions.to_double, invalid | {"1": 1.0, "-.5": -0.5, " 2e3 ": 2000.0})
    bigint_cases = {
        "7": 7,
        "-7.0": -7,
        "7.5": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    bigint_cases |= {
        "1e3": 1000,
        "1.0E7": 10**7,
        "1e10": 10**10,
        "-150e-1": -15,
        "0e0": 0,
    }
    bigint_cases |= dict.fromkeys(["15e-1", "1e19", "1e-30", "1e999999999"])
    check(conversions.to_bigint, invalid | bigint_cases)
    check(
        conversions.to_boolean,
        invalid | {"true": True, "false": False, "yes": None, "1": None},
    )


def test_fahrenheit_rounds_halves_away_from_zero(check):
    check(
        fahrenheit,
        {0.025: 32.05, 21.125: 70.03, -17.825: -0.09, 21.111: 70.0},
        "double",
    )


def test_truncate_text_limits_character_count(check):
    cases = {"é😀xy": "é😀x", " a": " a", " \t\r\n": None, "": None, "\u00a0": "\u00a0"}
    check(lambda value: text.truncate_text(value, 3), cases)


def test_strip_blanks_trims_leading_and_trailing_whitespace_only(check):
    check(
        text.strip_blanks,
        {"\t a \n😀\r\n": "a \n😀", " \n": "", "": "", "\f": "\f", None: None},
    )


def test_from_base64_requires_padding_and_allows_whitespace(check):
    invalid = dict.fromkeys(
        ["YQ", "YQ=", "YWI", "Y", "YQ==YQ==", "YQ===", "!!!!", "-_-_", None]
    )
    valid = {
        "YQ==": b"a",
        "YQ= =": b"a",
        " Y W\r\nI=\n": b"ab",
        "YWJj": b"abc",
        "": b"",
    }
    check(encoding.from_base64, invalid | valid)


def test_gunzip_decompresses_valid_gzip_only(check):
    gzipped = gzip.compress(b"text")
    invalid = dict.fromkeys(
        [gzipped[:-1], gzipped + b"x", gzipped[:-8] + bytes(8), b"text", b"", None]
    )
    check(
        encoding.gunzip,
        invalid | {gzipped: b"text", gzipped * 2: b"texttext"},
        "binary",
    )


def test_sql_literal_preserves_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "a\nb\\n",
        "100\\%",
        "-- /*",
        "😀",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("studentId", "student_id"),
        ("homeZIPCode", "home_zip_code"),
        ("level2Name", "level2_name"),
        ("Major", "major"),
        ("degree_Major", "degree__major"),
        ("URL", "url"),
    ],
)
def test_snake_case(name, expected):
    assert snake_case(name) == expected


def test_json_leaves_preserves_number_format_and_keeps_last_duplicate_key(apply):
    raw_json = '{"aB": 1.50, "a": {"b": [1E2, "é"], "none": {}}, "c": null}'
    assert apply(json_leaves, [raw_json, "[1]", '{"a": NaN}', None]) == [
        {"a_b": '[1E2,"é"]', "c": None},
        *[None] * 3,
    ]
    (original_case_fields,) = apply(
        lambda value: json_leaves(value, snake_names=False), [raw_json]
    )
    assert original_case_fields == {"aB": "1.50", "a_b": '[1E2,"é"]', "c": None}
