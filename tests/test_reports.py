"""Hand-written cases for lap gaps, car mentions and JSON fields. The malformed payloads are synthetic."""

import json
from collections import defaultdict

import pytest

from pitwall.catalog import JOBS
from pitwall.schemas import TOPIC_FIELDS
from tests.comparing import to_sorted_rows, run_sql
from tests.tables import at, make_data_folder, numbered

JSON_TYPES = {
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}
EDGE_CASE_PAYLOADS = [
    '{"a": 1, "a": "1", "b": 1.0, "c": 1e2, "d": -0, "e": 1e999, "f": '
    + "9" * 50
    + "}",
    r'{"date": "[x\"]\\", "DATE": {"date": 1, "date": 2}, "": [], "n": null, "s": "null", "t": true}',
    '{"session_key":1},{"_end_of_text":true}] junk',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}], [{"a": 2}',
    '[{"a": 1}]',
    '{"a": "cut',
    "{}",
    "null",
]


@pytest.fixture(scope="module")
def tricky_data(tmp_path_factory):
    records = numbered(
        {"topic": "position", "payload": payload} for payload in EDGE_CASE_PAYLOADS
    )
    return make_data_folder(tmp_path_factory.mktemp("tricky"), topic_records=records)


def test_lap_gaps_include_missing_first_laps_last_laps_and_cars(spark, tmp_path):
    stored_laps = [
        {"id": lap, "session_key": 1, "driver_number": 44, "lap_number": lap}
        for lap in (3, 6)
    ]
    source_laps = [{"lap_number": lap} for lap in (1, 2, 2, 3, 4, 7, 9, None)] + [
        {"driver_number": 7, "lap_number": 1}
    ]
    gaps_df = JOBS["stored_lap_gaps"](
        spark,
        make_data_folder(tmp_path, stored_laps=stored_laps, laps=numbered(source_laps)),
    )
    expected = [
        (7, 1, 1, 1),
        (44, 1, 2, 2),
        (44, 4, 5, 2),
        (44, 7, 7, 1),
        (44, 9, 9, 1),
    ]
    assert sorted(row[1:] for row in gaps_df.collect()) == expected


def test_car_mention_before_first_lap_resolves_driver(spark, tmp_path):
    lap = {
        "id": 1,
        "session_key": 1,
        "driver_number": 44,
        "lap_number": 1,
        "date_start": at(9),
        "name_acronym": "ABC",
    }
    message = {"id": 1, "session_key": 1, "date": at(0), "message": "CAR 44 STALLED"}
    mention = JOBS["car_mentions"](
        spark, make_data_folder(tmp_path, stored_laps=[lap], stored_control=[message])
    ).first()
    assert (mention["lap_number"], mention["name_acronym"]) == (None, "ABC")


def test_decoder_accepts_only_single_complete_json_objects(spark, tricky_data):
    assert to_sorted_rows(
        JOBS["decode_topics_stream"](spark, tricky_data).select("ingest_seq")
    ) == [(1,), (2,), (8,)]


def parse_json_objects(source, text):
    try:
        parsed = json.loads(text or "", parse_constant=int)
    except ValueError:
        return []
    records = parsed if source == "api_snapshots" else [parsed]
    return (
        records
        if isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        else []
    )


@pytest.mark.parametrize("fixture", ["tricky_data", "awkward_data", "sample_data"])
def test_schema_drift_matches_python_json_parser(request, spark, fixture):
    data_dir = request.getfixturevalue(fixture)
    timestamps_by_field = defaultdict(list)
    payload_query = """
        SELECT 'api_snapshots', endpoint, fetched_at, body FROM api_snapshots WHERE http_status = 200
        UNION ALL SELECT 'topic_records', topic, arrived_at, payload FROM topic_records
    """
    for source, topic, timestamp, payload in to_sorted_rows(
        run_sql(data_dir, payload_query)
    ):
        for record in (
            parse_json_objects(source, payload)
            if (fields := TOPIC_FIELDS.get(topic))
            else []
        ):
            for name, value in record.items():
                status = (
                    "declared"
                    if name in fields
                    else "case_variant" if name.lower() in fields else "undeclared"
                )
                timestamps_by_field[
                    source, topic, name, JSON_TYPES.get(type(value), "null"), status
                ].append(timestamp)
    expected = [
        (*key, len(timestamps), min(timestamps), max(timestamps))
        for key, timestamps in timestamps_by_field.items()
    ]
    assert sorted(
        to_sorted_rows(JOBS["source_schema_drift"](spark, data_dir))
    ) == sorted(expected)
