"""Unit tests for column expressions. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.functions import file_names, payloads, times, urls
from reelmart.functions.assets import best_asset
from reelmart.schemas import ENGAGEMENT_FIELDS, STATS_FIELDS
from tests.support import make_df, collect_rows, parse_utc


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    df = make_df(spark, f"value {data_type}", [{"value": value} for value in values])
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(F.col("value")).alias("result")))
    ]


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, list(cases), data_type))) == cases


def test_written_date_ignores_utc_offset(spark):
    june_18 = date(2025, 6, 18)
    valid = ["2025-06-18T23:30:00-05:00", "2025-06-18", "2025-06-18 and then junk"]
    invalid = [
        "2025-02-30T10:00:00Z",
        "0000-01-01",
        "2025-6-18",
        " 2025-06-18",
        "2025",
        "",
        None,
    ]
    assert_maps(
        spark,
        times.written_date,
        dict.fromkeys(valid, june_18) | dict.fromkeys(invalid),
    )


def test_instant_parses_iso_8601_and_defaults_to_utc(spark):
    cases = {
        "2025-03-09T02:30:00": parse_utc("2025-03-09T02:30:00"),
        "2025-03-09T02:30:00.123456789Z": parse_utc("2025-03-09T02:30:00.123456"),
        "2025-03-09 02:30:00,5": parse_utc("2025-03-09T02:30:00.5"),
        "2025-06-18T23:30:00-05:00": parse_utc("2025-06-19T04:30:00"),
        "2025-06-18T23:30+0530": parse_utc("2025-06-18T18:00:00"),
        "2025-06-18T23:30:00+02": parse_utc("2025-06-18T21:30:00"),
        "2025-06-18": parse_utc("2025-06-18T00:00:00"),
    }
    invalid = [
        "2025-06-18T24:10:00Z",
        "2025-06-18T10:00:00 PST",
        "2025-06-18T10:00:00Z\n",
        "10:00:00",
        "now",
        "2025",
        "",
        None,
    ]
    assert_maps(spark, times.instant, cases | dict.fromkeys(invalid))


def test_snapshot_name_uses_utc_and_truncates_fractional_seconds(spark):
    cases = {
        parse_utc("2025-03-09T02:30:59.999999"): " Ab_2025-03-09T02-30-59.json",
        parse_utc("2025-11-02T05:30:00"): " Ab_2025-11-02T05-30-00.json",
        parse_utc("2025-11-02T06:30:00"): " Ab_2025-11-02T06-30-00.json",
        parse_utc("1969-12-31T23:59:59.5"): " Ab_1969-12-31T23-59-59.json",
    }
    assert_maps(
        spark,
        lambda ts: file_names.snapshot_file_name(F.lit(" Ab"), ts),
        cases,
        "timestamp",
    )


@pytest.mark.parametrize(
    ("name", "media_id", "stamp"),
    [
        ("0012_2025-03-09T02-30-00.json", "0012", parse_utc("2025-03-09T02:30:00")),
        ("Abc1_2025-03-09T02-30-00.json.bak", "bc1", parse_utc("2025-03-09T02:30:00")),
        ("ABC_2025-03-09T02-30-00.json", "", parse_utc("2025-03-09T02:30:00")),
        ("abc_2025-02-30T02-30-00.json", "abc", None),
        ("abc_2025-03-09T02-30-60.json", "abc", None),
        ("abc_2025-03-09T02-30-00.csv", "", None),
    ],
)
def test_extracts_media_id_and_timestamp_from_file_name(spark, name, media_id, stamp):
    assert evaluate(spark, file_names.file_id, [name]) == [media_id]
    assert evaluate(spark, file_names.file_stamp, [name]) == [stamp]


def test_best_asset_prefers_type_then_position(spark):
    def make_assets(*types: str | None) -> list:
        return [
            {"type": asset_type, "url": str(position)}
            for position, asset_type in enumerate(types)
        ]

    asset_lists = [
        make_assets("OriginalFile", "Mp4VideoFile", "Mp4VideoFile"),
        make_assets("mp4videofile", None, "OriginalFile"),
        [None, *make_assets("Still")],
        [],
        None,
    ]
    selected_urls = evaluate(
        spark,
        lambda value: best_asset(value)["url"],
        asset_lists,
        "array<struct<type: string, url: string>>",
    )
    assert selected_urls == ["1", "2", None, None, None]


def test_extracts_site_and_query_parameter(spark):
    assert_maps(
        spark,
        urls.site,
        {
            "HTTP://A.Example:80/x": "a.example",
            "https://Ä?x": "Ä",
            "https://": "",
            "//a": None,
            None: None,
        },
    )
    cases = {
        "x?a=1&utm_source=A%20b&utm_source=c": "A%20b",
        "x?utm_source=#y": "",
        "x#?utm_source=a": None,
        "x?my_utm_source=a": None,
    }
    assert_maps(
        spark, lambda url: urls.extract_query_parameter(url, "utm_source"), cases
    )


def test_decode_nulls_only_invalid_fields(spark):
    body = """{"load_count": 9223372036854775808, "play_count": 3.0, "play_rate": "NaN",
        "hours_watched": 2, "engagement": [0.5], "visitors": 9223372036854775807}"""
    assert evaluate(
        spark, lambda value: payloads.decode(value, STATS_FIELDS), [body]
    ) == [
        {
            "load_count": None,
            "play_count": None,
            "play_rate": None,
            "hours_watched": 2.0,
            "engagement": None,
            "visitors": 2**63 - 1,
        }
    ]
    body = '{"engagement_data": [1, {"engagement": 9}, 3], "engagement": 0.5}'
    assert evaluate(
        spark, lambda value: payloads.decode(value, ENGAGEMENT_FIELDS), [body]
    ) == [{"engagement": 0.5, "engagement_data": None}]


def test_field_types_deduplicates_keys_keeping_last_type(spark):
    record = r'{"a": 1, "A": {"x": 1, "x": 2}, "a": "1", "q\"": "[\\", "": null, "t": "true"}'
    (fields,) = evaluate(spark, payloads.field_types, [record])
    assert sorted((entry["field"], entry["json_type"]) for entry in fields) == [
        ("", "null"),
        ("A", "object"),
        ("a", "string"),
        ('q"', "string"),
        ("t", "string"),
    ]


def test_field_types_handles_long_escaped_strings(spark):
    record = json.dumps({"description": '<p class="é">\n' * 50_000})
    assert evaluate(spark, payloads.field_types, [record]) == [
        [{"field": "description", "json_type": "string"}]
    ]


_TEXT = st.text('ab"\\{}[], \n', max_size=4) | st.just("seal")
_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | _TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(_TEXT, children, max_size=3)
    | st.lists(st.dictionaries(_TEXT, children, max_size=2), max_size=3),
    max_leaves=6,
).map(json.dumps)
_CORRUPTIONS = st.sampled_from(
    ["", "", " ", "\n", "]", "}", ",", "'", '"', ",1", '],[{"seal":1}', "NaN", "x"]
)


@st.composite
def _corrupted_json(draw) -> str:
    text = draw(_JSON)
    pos = draw(st.sampled_from([0, len(text)]) | st.integers(0, len(text)))
    return (
        text[:pos]
        + draw(_CORRUPTIONS)
        + text[pos + draw(st.sampled_from([0, 0, 1, 99])) :]
    )


def _classify_json_body(body: str) -> dict:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return {"is_json": False, "is_snapshot": False, "batch_size": None}
    is_batch = isinstance(value, list) and all(
        isinstance(element, dict) for element in value
    )
    return {
        "is_json": True,
        "is_snapshot": isinstance(value, dict) and bool(value),
        "batch_size": len(value) if is_batch else None,
    }


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(_corrupted_json(), min_size=40, max_size=60))
def test_payload_checks_match_strict_json_parser(spark, bodies):
    def build_checks(body):
        names = ("is_json", "is_snapshot", "batch_size")
        return F.struct(*(getattr(payloads, name)(body).alias(name) for name in names))

    assert_maps(
        spark, build_checks, {body: _classify_json_body(body) for body in bodies}
    )
