"""Small edge-case tables with many ties, nulls, duplicates, skewed keys and malformed JSON payloads.

All data, including the corrupted text, is synthetic. Values are drawn from
short lists so that every job's boundary cases actually occur.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from datetime import datetime, timedelta, timezone

from pitwall.schemas import TOPIC_FIELDS, TOPIC_TABLES
from tests.tables import at

SESSIONS = [7, 7, 7, 0, -3, 2**40, 12, 13]
DRIVERS = [44, 44, 1, 2, 3, 99]
LAP_NUMBERS = [*range(-1, 9), *range(1020, 1030), 2**31 - 2, 2**31 - 1]
DURATIONS = [
    90.0,
    90.0,
    91.5,
    92.25,
    96.3,
    96.301,
    60.0,
    5.0,
    0.0004,
    300.0,
    1e7,
    0.0,
    -1.0,
    math.nan,
    math.inf,
]
ACRONYMS = ["ABC", "abc ", "DEF", "GHI", "JKL", " mno", "", "é" * 255, "x" * 256]
TEAMS = [
    "Alpha",
    " ALPHA",
    "Ærø Racing",
    "ærø racing ",
    "チーム",
    "Delta",
    "Echo",
    "Fox",
    "",
    " ",
]
COLOURS = ["AA00FF", "#aa00ff ", "112233", "##112233", "#", ""]
CATEGORIES = ["Flag", "flag", "Other", "", "🏁" * 50, "c" * 51]
FLAGS = [
    "GREEN",
    "clear",
    " Yellow ",
    "YELLOW",
    "SC",
    "RED",
    "CHEQUERED",
    "BLUE",
    "f" * 51,
]
MESSAGES = [
    "CHEQUERED FLAG",
    "CHEQUERED FLAG ",
    "chequered flag",
    'SAY "BOX"\nNOW 🏁',
    "CAR 44 \\ STOPPED",
    "",
]

MISTYPED = [
    "44",
    "-007",
    "91.5",
    "1:31.4",
    "",
    " 44",
    "NaN",
    3.7,
    4.0,
    True,
    [1],
    {"session_key": 1},
    2**31,
    2**70,
]
BAD_TIMES = [
    "pending",
    "",
    "2024-02-30T10:00:00Z",
    "2024-03-10T24:00:00",
    "2024-03-10T07:00:60Z",
    "2024-03-10T07:00:00.12Z",
    "2024-03-10T07:00:00+0200",
    "2024-03-10T07:00:00Z\n",
    " 2024-03-10T07:00:00",
    "2024-03-10",
]
UNREADABLE = [
    None,
    "",
    "plain text",
    "null",
    "5",
    '"text"',
    "[]",
    "{'session_key': 7}",
    '{"session_key": 7} and more',
]


class EdgeCaseGenerator:
    """Generates edge-case rows deterministically from a seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        """Generate rows for every landed table."""
        row_counts = {"laps": 400, "position": 500, "drivers": 45, "race_control": 120}
        tables = {}
        for topic, row_count in row_counts.items():
            tables[TOPIC_TABLES[topic]] = self._arrivals(
                self._record(topic) for _ in range(row_count)
            )
        tables["topic_records"] = self._arrivals(
            self._topic_record() for _ in range(1500)
        )
        tables["position_changelog"] = self._arrivals(
            self._changelog_entry() for _ in range(300)
        )
        tables["api_snapshots"] = self._snapshots()
        tables["stored_laps"], tables["stored_control"] = (
            self._stored_laps(),
            self._stored_messages(),
        )
        tables["served_laps"] = self._served(tables["stored_laps"], "team_name")
        tables["served_control"] = self._served(tables["stored_control"], "message")
        return tables

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, values, null_rate: float = 0.05):
        return None if self._chance(null_rate) else self._random.choice(values)

    def _time(self) -> datetime | None:
        if self._chance(0.04):
            return None
        hour = self._pick([0, 0, 0, 1, 30], 0)
        fraction = self._pick([0, 0, 0, 0, 0.000001, 0.0015], 0)
        return at(3600 * hour + 5 * self._random.randrange(60) + fraction)

    def _record(self, topic: str) -> dict:
        values = {
            "session_key": self._pick(SESSIONS),
            "driver_number": self._pick(DRIVERS),
            "date": self._time(),
            "date_start": self._time(),
            "lap_number": self._pick(LAP_NUMBERS[:6]),
            "lap_duration": self._pick(DURATIONS),
            "st_speed": self._pick([0, 300, 300, 310, -5]),
            "position": self._pick([1, 2, 3, 4, 5], 0.15),
            "name_acronym": self._pick(ACRONYMS),
            "team_name": self._pick(TEAMS),
            "team_colour": self._pick(COLOURS, 0.7),
            "category": self._pick(CATEGORIES),
            "flag": self._pick(FLAGS),
            "message": self._pick(MESSAGES),
        }
        return {field: values[field] for field in TOPIC_FIELDS[topic]}

    def _numbers(self, count: int) -> list[int]:
        """Return unique ascending integers sampled from a range that includes negatives and exceeds 32 bits."""
        return sorted(self._random.sample(range(-(2**30), 2**36), count))

    def _arrivals(self, rows) -> list[dict]:
        records = []
        for row in rows:
            records.append(
                self._random.choice(records[-3:])
                if records and self._chance(0.2)
                else row
            )
        ingest_seqs = self._numbers(len(records))
        return [
            {**row, "ingest_seq": ingest_seqs[index], "arrived_at": at(index)}
            for index, row in enumerate(records)
        ]

    def _time_text(self, timestamp: datetime) -> str:
        if self._chance(0.06):
            return self._random.choice(BAD_TIMES)
        local_time = timestamp.astimezone(
            timezone(timedelta(minutes=self._pick([0, 0, 0, 0, 120, -330], 0)))
        )
        text = local_time.isoformat(
            self._pick("T ", 0),
            self._pick(["seconds", "milliseconds", "microseconds"], 0),
        )
        return text.replace("+00:00", self._pick(["Z", "", "+00:00"], 0))

    def _members(self, record: dict) -> dict:
        json_fields = (
            {"extra": {"session_key": 5, "position": [1, None]}}
            if self._chance(0.1)
            else {}
        )
        for field, value in record.items():
            if isinstance(value, datetime):
                value = self._time_text(value)
            elif isinstance(value, float) and not math.isfinite(value):
                value = 90
            if self._chance(0.03):
                value = self._random.choice(MISTYPED)
            if not self._chance(0.01):
                json_fields[field.upper() if self._chance(0.01) else field] = value
        return json_fields

    def _json(self, value) -> str | None:
        if self._chance(0.04):
            return self._random.choice(UNREADABLE)
        json_options = {
            "indent": self._pick([1], 0.8),
            "sort_keys": self._chance(0.3),
            "ensure_ascii": self._chance(0.5),
        }
        text = json.dumps(value, **json_options)
        if self._chance(0.04):
            truncated = text[: self._random.randrange(len(text))]
            return self._random.choice(
                [truncated, f"[{text}]", f"{text},{text}", f"{text}]"]
            )
        return f" {text}\n" if self._chance(0.1) else text

    def _topic_record(self) -> dict:
        topic = self._pick(
            [
                "laps",
                "laps",
                "position",
                "position",
                "position",
                "drivers",
                "race_control",
            ],
            0,
        )
        # Some records include fields from another topic, which must not appear in the decoded output.
        extra_fields = (
            self._record(self._pick(list(TOPIC_FIELDS), 0)) if self._chance(0.2) else {}
        )
        record = {**extra_fields, **self._record(topic)}
        topic_label = (
            self._pick(["control", "Laps"], 0) if self._chance(0.02) else topic
        )
        return {
            "topic": topic_label,
            "payload": self._json({} if self._chance(0.01) else self._members(record)),
        }

    def _changelog_entry(self) -> dict:
        record = self._record("position")
        key = self._json(
            self._members(
                {field: record[field] for field in ("driver_number", "session_key")}
            )
        )
        return {
            "record_key": key or "",
            "payload": None if self._chance(0.2) else self._json(self._members(record)),
        }

    def _snapshots(self) -> list[dict]:
        """Generate API snapshots whose arrays grow, shrink and change in place.

        Feed 4 has no messages, so its current session is derived from its laps.
        """
        feeds = {
            feed: {endpoint: [] for endpoint in TOPIC_FIELDS} for feed in (1, 2, 3, 4)
        }
        sessions = dict.fromkeys(feeds, 7)
        snapshots = []
        for index, snapshot_id in enumerate(self._numbers(400)):
            feed = self._pick([1, 1, 1, 2, 3, 4], 0)
            if self._chance(0.04):
                sessions[feed], feeds[feed] = self._pick(SESSIONS, 0), {
                    endpoint: [] for endpoint in TOPIC_FIELDS
                }
            endpoint = self._pick(list(TOPIC_FIELDS)[: 3 if feed == 4 else 4], 0)
            elements = self._grown(feeds[feed][endpoint], endpoint, sessions[feed])
            snapshots.append(
                {
                    "snapshot_id": snapshot_id,
                    "feed_id": feed,
                    "endpoint": "weather" if self._chance(0.02) else endpoint,
                    "fetched_at": at(5 * index),
                    "http_status": self._pick([200] * 15 + [503], 0.03),
                    "body": self._json(
                        [*elements, self._pick([5, []], 0.3)]
                        if self._chance(0.02)
                        else elements
                    ),
                }
            )
        return snapshots

    def _grown(
        self, elements: list[dict], endpoint: str, session_key: int
    ) -> list[dict]:
        def make_element() -> dict:
            return self._members({**self._record(endpoint), "session_key": session_key})

        for _ in range(self._random.randrange(7)):
            elements.append(
                self._random.choice(elements)
                if elements and self._chance(0.3)
                else make_element()
            )
        if elements and self._chance(0.3):
            index = self._random.randrange(len(elements))
            elements[index] = {
                **elements[index],
                "lap_duration": self._pick([88.5, 89], 0.2),
            }
        return elements[: len(elements) // 2] if self._chance(0.1) else elements

    def _stored_laps(self) -> list[dict]:
        keys = list(
            itertools.product(sorted(set(SESSIONS)), sorted(set(DRIVERS)), LAP_NUMBERS)
        )
        laps = []
        for session_key, driver_number, lap_number in self._random.sample(
            keys, len(keys) * 4 // 5
        ):
            row = {
                **self._record("drivers"),
                **self._record("laps"),
                "position": self._pick([1, 2, 3, 4, 5, 10**9], 0),
            }
            if self._chance(0.8):
                row["lap_duration"] = 90 + self._random.randrange(28) / 4
            laps.append(
                {
                    **row,
                    "session_key": session_key,
                    "driver_number": driver_number,
                    "lap_number": lap_number,
                }
            )
        return [
            {**row, "id": row_id} for row_id, row in zip(self._numbers(len(laps)), laps)
        ]

    def _stored_messages(self) -> list[dict]:
        """Generate stored race-control messages.

        Timestamps trend upward and are null only near the end, so that the current session changes often.
        """
        return [
            {
                **self._record("race_control"),
                "id": row_id,
                "session_key": self._pick(SESSIONS, 0),
                "date": (
                    None
                    if index > 170 and self._chance(0.2)
                    else at(5 * (index // 3 + self._random.randrange(4)))
                ),
            }
            for index, row_id in enumerate(self._numbers(200))
        ]

    def _served(self, stored_rows: list[dict], field_to_null: str) -> list[dict]:
        """Generate warehouse rows: session 12 matches the store, 13 is missing, and the rest are truncated and corrupted."""
        served_rows = [row for row in stored_rows if row["session_key"] == 12]
        for row in stored_rows[: len(stored_rows) * 2 // 3]:
            if row["session_key"] not in (12, 13):
                key_overrides = [
                    {"session_key": None},
                    {"session_key": 99},
                    {"id": row["id"] + 1},
                ]
                overrides = [{}] * 8 + [{field_to_null: None}, *key_overrides]
                served_rows += [
                    {**row, **self._random.choice(overrides)}
                    for _ in range(self._pick([0, 1, 1, 1, 2], 0))
                ]
        return served_rows
