"""Tests for JSON parsing and timestamp conversion. The malformed payloads and timestamps are synthetic."""

from datetime import UTC, datetime

from pitwall.functions import times
from pitwall.sources.snapshots import parse_bodies
from pitwall.sources.topics import decode_topics
from tests.comparing import to_records
from tests.tables import make_dataframe


def decode_payloads(spark, topic, payloads, column):
    records_df = make_dataframe(
        spark,
        "topic string, payload string",
        [(topic, payload) for payload in payloads],
    )
    return {
        row["payload"]: row[column] for row in to_records(decode_topics(records_df))
    }


def test_only_single_complete_json_object_is_readable(spark):
    readable = [
        "{}",
        ' {"session_key": 1}\n',
        '{"other": [1, {"position": 2}]}',
        '{"position": "first"}',
    ]
    unreadable = [
        None,
        "",
        "not json",
        "5",
        "null",
        '"text"',
        "[]",
        "[{}]",
        '{"a": 1',
        "{}{}",
        "{},{}",
        "{'a': 1}",
    ]
    expected = dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert decode_payloads(spark, "position", expected, "is_readable") == expected


def test_integer_field_accepts_only_in_range_integer_literals(spark):
    literals = {"44": 44, "-1": -1, "2147483647": 2**31 - 1}
    literals |= dict.fromkeys(
        [
            '"44"',
            "3.7",
            "4.0",
            "1e2",
            "true",
            "null",
            "[4]",
            '{"position": 4}',
            "2147483648",
        ]
    )
    expected = {
        f'{{"position": {literal}, "session_key": 7}}': value
        for literal, value in literals.items()
    }
    assert decode_payloads(spark, "position", expected, "position") == expected
    assert set(
        decode_payloads(spark, "position", expected, "session_key").values()
    ) == {7}


def test_duration_field_accepts_numbers_and_rejects_strings(spark):
    literals = {
        "91": 91.0,
        "91.25": 91.25,
        "9.1e1": 91.0,
        '"91.25"': None,
        '"NaN"': None,
        '"Infinity"': None,
    }
    expected = {
        f'{{"lap_duration": {literal}}}': value for literal, value in literals.items()
    }
    assert decode_payloads(spark, "laps", expected, "lap_duration") == expected


def test_string_field_accepts_only_strings_and_preserves_content(spark):
    literals = {
        '""': "",
        r'" a\"\n🏁"': ' a"\n🏁',
        f'"{"x" * 9000}"': "x" * 9000,
        "5": None,
        '["a"]': None,
    }
    expected = {
        f'{{"message": {literal}}}': value for literal, value in literals.items()
    }
    expected['{"MESSAGE": "other name"}'] = None
    assert decode_payloads(spark, "race_control", expected, "message") == expected


def test_parse_bodies_requires_http_success_and_array_of_objects(spark):
    expected = {(200, '[{"a": 1},\n{}]'): "ok", (200, " [ ] "): "empty"}
    expected |= dict.fromkeys([(503, "[{}]"), (None, None)], "http_error")
    expected |= {
        (200, body): "malformed"
        for body in (None, "", "{}", "[{}", "[{}, 5]", "[{}, null]", "[[]]", "[{}]x")
    }
    df = make_dataframe(
        spark,
        "http_status int, body string, sent string",
        [(*poll, poll[1]) for poll in expected],
    )
    parsed = parse_bodies(df, ["session_key"]).collect()
    assert {
        (row["http_status"], row["sent"]): row["outcome"] for row in parsed
    } == expected


def test_timestamp_strings_truncate_to_millis_and_convert_or_drop_offset(spark):
    def make_timestamp(hour, minute, micros=0):
        return datetime(2024, 3, 10, hour, minute, 0, micros, UTC)

    expected = {
        "2024-03-10T10:00:00.123987+02:00": (
            make_timestamp(8, 0, 123_000),
            "2024-03-10T10:00:00.123Z",
            120,
        ),
        "2024-03-10T10:00:00.999-05:30": (
            make_timestamp(15, 30, 999_000),
            "2024-03-10T10:00:00.999Z",
            -330,
        ),
        "2024-03-10 02:30:00": (make_timestamp(2, 30), "2024-03-10T02:30:00.000Z", 0),
    }
    for invalid in (
        "garbage",
        "",
        "2023-02-29T10:00:00Z",
        "2024-03-10T10:00:00.1Z",
        "2024-03-10T10:00:00Z ",
        None,
    ):
        expected[invalid] = (None, invalid, None)
    df = make_dataframe(spark, "text string", [(text,) for text in expected])
    parsed_df = df.select(
        "text",
        times.parse_utc_timestamp("text"),
        times.format_topic_timestamp("text"),
        times.parse_offset_minutes("text"),
    )
    assert {
        row.pop("text"): tuple(row.values()) for row in to_records(parsed_df)
    } == expected


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    ]
    df = make_dataframe(
        spark, "instant timestamp", [(timestamp,) for timestamp in timestamps]
    )
    assert sorted(
        df.select(
            times.format_timestamp_millis("instant"),
            times.format_timestamp_micros("instant"),
        ).collect()
    ) == [
        ("1969-12-31T23:59:59.999Z", "1969-12-31T23:59:59.999999+00:00"),
        ("2024-03-10T02:30:00.000Z", "2024-03-10T02:30:00+00:00"),
    ]
