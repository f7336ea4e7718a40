"""Column types, keys and schemas for all topics and tables. Schemas are never inferred from data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

# Each column has the same type in every schema, except that the warehouse widens integers.
COLUMN_TYPES = {
    "session_key": BIGINT,
    "driver_number": INT,
    "date": TIMESTAMP,
    "date_start": TIMESTAMP,
    "lap_duration": DOUBLE,
    "lap_number": INT,
    "st_speed": INT,
    "position": INT,
    "name_acronym": STRING,
    "team_name": STRING,
    "team_colour": STRING,
    "category": STRING,
    "flag": STRING,
    "message": STRING,
    "id": BIGINT,
    "ingest_seq": BIGINT,
    "arrived_at": TIMESTAMP,
    "topic": STRING,
    "topic_partition": INT,
    "topic_offset": BIGINT,
    "record_key": STRING,
    "payload": STRING,
    "snapshot_id": BIGINT,
    "element_index": INT,
    "feed_id": BIGINT,
    "endpoint": STRING,
    "fetched_at": TIMESTAMP,
    "http_status": INT,
    "body": STRING,
    "time_text": STRING,
    "event_time": TIMESTAMP,
    "table_name": STRING,
    "reason": STRING,
}


def build_schema(*names: str, **explicit_types) -> StructType:
    """Build a schema from columns in ``COLUMN_TYPES``, followed by explicitly typed columns."""
    types = {name: COLUMN_TYPES[name] for name in names} | explicit_types
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CAR_KEY = ["session_key", "driver_number"]
LAP_KEY = [*CAR_KEY, "lap_number"]
LAP_VALUES = ["date_start", "lap_duration", "st_speed"]
DRIVER_DETAILS = ["name_acronym", "team_name", "team_colour"]

# Fields of each topic, in serialisation order.
LAP_FIELDS = [
    "session_key",
    "date_start",
    "driver_number",
    "lap_duration",
    "lap_number",
    "st_speed",
]
POSITION_FIELDS = [*CAR_KEY, "date", "position"]
DRIVER_FIELDS = [*CAR_KEY, *DRIVER_DETAILS]
MESSAGE_FIELDS = ["session_key", "date", "category", "flag", "message"]
TOPIC_FIELDS = {
    "laps": LAP_FIELDS,
    "position": POSITION_FIELDS,
    "drivers": DRIVER_FIELDS,
    "race_control": MESSAGE_FIELDS,
}
TOPIC_TIME_COLUMNS = {"laps": "date_start", "position": "date", "race_control": "date"}
TOPIC_TABLES = {
    "laps": "laps",
    "position": "positions",
    "drivers": "drivers",
    "race_control": "race_control",
}
CONTROL_TOPIC = "control"

# The exact message that ends a session.
END_MESSAGE = "CHEQUERED FLAG"

ENRICHED_LAP_FIELDS = [*LAP_FIELDS, "position", *DRIVER_DETAILS]

# Tables that exist in both the store and the warehouse.
LAP_TABLE = "driver_laps"
MESSAGE_TABLE = "race_control"
STORE_FIELDS = {LAP_TABLE: ENRICHED_LAP_FIELDS, MESSAGE_TABLE: MESSAGE_FIELDS}
STORE_TIME_COLUMNS = {LAP_TABLE: "date_start", MESSAGE_TABLE: "date"}
STORED_TABLES = {LAP_TABLE: "stored_laps", MESSAGE_TABLE: "stored_control"}
SERVED_TABLES = {LAP_TABLE: "served_laps", MESSAGE_TABLE: "served_control"}


@dataclass(frozen=True)
class Envelope:
    """Metadata columns propagated from a topic record to the store.

    ``scope`` isolates the records of independent deployments. ``arrival`` identifies a
    record and defines the arrival order.
    """

    scope: tuple[str, ...]
    arrival: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The scope columns followed by the arrival columns."""
        return [*self.scope, *self.arrival]


EMPTY_ENVELOPE = Envelope((), ())
LANDED_ENVELOPE = Envelope((), ("ingest_seq",))
EXTRACTOR_ENVELOPE = Envelope(("feed_id",), ("snapshot_id", "element_index"))
KAFKA_ENVELOPE = Envelope((), ("arrived_at", "topic_partition", "topic_offset"))


def store_schema(
    table_name: str, envelope: Envelope = EMPTY_ENVELOPE, use_ntz: bool = False
) -> StructType:
    """Build a store table's schema: a non-nullable id, the table's fields and the source record's envelope.

    With ``use_ntz``, the time column holds UTC wall-clock time (``TIMESTAMP_NTZ``) rather than an instant.
    """
    time_column_type = {
        STORE_TIME_COLUMNS[table_name]: TIMESTAMP_NTZ if use_ntz else TIMESTAMP
    }
    fields = build_schema(
        *STORE_FIELDS[table_name], *envelope.columns, **time_column_type
    )
    return StructType([StructField("id", BIGINT, nullable=False), *fields])


def warehouse_schema(
    table_name: str, envelope: Envelope = EMPTY_ENVELOPE
) -> StructType:
    """Build a warehouse table's schema: the store schema with integers widened to 64 bits, plus the envelope."""
    widened = [
        StructField(field.name, BIGINT) if field.dataType == INT else field
        for field in store_schema(table_name)
    ]
    return StructType([*widened, *build_schema(*envelope.columns)])


# Schemas of the Parquet tables that a data directory may contain, each stored as NAME.parquet.
LANDED_SCHEMAS = {
    "api_snapshots": build_schema(
        "snapshot_id", "feed_id", "endpoint", "fetched_at", "http_status", "body"
    ),
    "topic_records": build_schema("ingest_seq", "topic", "payload", "arrived_at"),
    "position_changelog": build_schema(
        "ingest_seq", "record_key", "payload", "arrived_at"
    ),
    **{
        name: build_schema("ingest_seq", *TOPIC_FIELDS[topic], "arrived_at")
        for topic, name in TOPIC_TABLES.items()
    },
    **{name: store_schema(table) for table, name in STORED_TABLES.items()},
    **{name: warehouse_schema(table) for table, name in SERVED_TABLES.items()},
}
