"""Batch jobs that decode, audit and encode JSON topic records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from pitwall.functions.strict_json import (
    as_number,
    as_quoted_number,
    as_text,
    is_numeric,
    to_json_object,
    with_parsed_object,
)
from pitwall.functions.times import format_timestamp_millis
from pitwall.functions.values import all_not_null
from pitwall.operators.joins import union_by_name
from pitwall.parallel import spread
from pitwall.schemas import (
    CAR_KEY,
    COLUMN_TYPES,
    LANDED_ENVELOPE,
    TOPIC_FIELDS,
    TOPIC_TABLES,
    TOPIC_TIME_COLUMNS,
)
from pitwall.sinks.topics import encode_json_fields, publish
from pitwall.sources.kafka import envelope_to_key, is_broker, write_kafka
from pitwall.sources.tables import read_table
from pitwall.sources.topics import (
    DATA_TOPICS,
    decode_topics,
    decoded_column,
    get_topic_fields,
    is_declared,
    with_event_time,
)
from pitwall.workspace import new_folder

FIELD_STATES = ["unreadable", "missing", "explicit_null", "valid", "invalid"]


def decode_leniently(records: DataFrame) -> DataFrame:
    """Decode parseable lap and position records, coercing quoted numbers to numeric types."""
    topics = ["laps", "position"]
    strict_cols, quoted_cols = {}, {}
    for field in filter(is_numeric, get_topic_fields(topics)):
        value = f"record.{field}"
        data_type = COLUMN_TYPES[field]
        strict_cols[field] = when(is_declared(field), as_number(value, data_type))
        quoted_cols[f"quoted_{field}"] = when(
            is_declared(field) & isnull(field), as_quoted_number(value, data_type)
        )
    time_text = as_text("if(topic = 'laps', record.date_start, record.date)")
    parsed = with_parsed_object(
        _filter_topics(records, topics),
        "record",
        "payload",
        get_topic_fields(topics),
        untyped=True,
    )
    decoded = (
        parsed.filter(isnotnull("record"))
        .withColumns({**strict_cols, "time_text": time_text})
        .withColumns(quoted_cols)
    )

    def coalesce_quoted(*fields: str) -> list[str]:
        return [f"coalesce({field}, quoted_{field}) AS {field}" for field in fields]

    return with_event_time(decoded).selectExpr(
        "ingest_seq",
        "topic",
        *coalesce_quoted(*CAR_KEY),
        "event_time",
        *coalesce_quoted("lap_duration", "lap_number", "st_speed", "position"),
        " + ".join(f"int({name} IS NOT NULL)" for name in quoted_cols)
        + " AS coerced_fields",
    )


def decode_topics_coerced(spark: SparkSession, data: str) -> DataFrame:
    """Decode lap and position records leniently; ``coerced_fields`` counts the numbers coerced from strings.

    Returns one row per parseable record. Only plain numeric strings are coerced: ``"44"``, but not ``"1:31.4"``.
    """
    return decode_leniently(read_table(spark, data, "topic_records"))


def compute_field_quality(records: DataFrame) -> DataFrame:
    """Count the records in each of ``FIELD_STATES`` per topic and declared field."""
    fields = get_topic_fields(DATA_TOPICS)
    # There are few distinct combinations of field states, so pre-aggregating leaves few rows to unpivot.
    states = when(
        isnotnull("members"), array(*map(_classify_field_state, fields))
    ).alias("states")
    decoded = _with_variant_fields(decode_topics(_filter_topics(records, DATA_TOPICS)))
    pattern_counts = decoded.groupBy("topic", "is_readable", states).count()
    declared_fields = coalesce(
        *(
            when(col("topic") == topic, lit(names))
            for topic, names in TOPIC_FIELDS.items()
        )
    )
    field_state = get(
        "states", array_position(lit(fields), col("field_name")).cast("int") - 1
    )
    by_field = pattern_counts.withColumn(
        "field_name", explode(declared_fields)
    ).withColumn(
        "state",
        when(col("is_readable"), coalesce(field_state, lit("valid"))).otherwise(
            "unreadable"
        ),
    )
    return by_field.groupBy("topic", "field_name").agg(
        F.sum("count").alias("records"),
        *(
            F.sum(when(col("state") == state, col("count")).otherwise(0)).alias(state)
            for state in FIELD_STATES
        ),
    )


def topic_field_quality(spark: SparkSession, data: str) -> DataFrame:
    """Measure, per topic and field, what permissive decoding silently skips or converts to null.

    Each record is counted in exactly one of ``FIELD_STATES``, so a change in a producer's format stands out.
    """
    return compute_field_quality(read_table(spark, data, "topic_records"))


def encode_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Encode typed tables, keyed by topic, as JSON records. Some payload values are also returned as columns."""

    def encode_topic(topic: str, df: DataFrame) -> DataFrame:
        json_fields = encode_json_fields(TOPIC_FIELDS[topic])
        null_string = lit(None).cast("string")
        time_text = (
            format_timestamp_millis(TOPIC_TIME_COLUMNS[topic])
            if topic in TOPIC_TIME_COLUMNS
            else null_string
        )
        return df.withColumn("time_text", time_text).select(
            lit(topic).alias("topic"),
            "ingest_seq",
            to_json_object(**json_fields).alias("payload"),
            "session_key",
            "time_text",
            json_fields.get("message", null_string).alias("message"),
            sum(value.isNull().cast("int") for value in json_fields.values()).alias(
                "null_fields"
            ),
            "arrived_at",
        )

    return union_by_name(encode_topic(topic, df) for topic, df in tables.items())


def replay_topics(spark: SparkSession, data: str, location: str) -> DataFrame:
    """Publish a data folder's decoded tables to a broker or a new folder, for the processor to read as landed records."""
    records = encode_records(
        {topic: read_table(spark, data, name) for topic, name in TOPIC_TABLES.items()}
    )
    if not is_broker(location):
        return publish(records, location)
    write_kafka(envelope_to_key(records, LANDED_ENVELOPE), location)
    return records


def encode_topic_records(spark: SparkSession, data: str) -> DataFrame:
    """Republish the four decoded tables as JSON topics, so that consumers can replay history.

    Returns one record per row, with its topic's fields in order, explicit nulls and millisecond-precision timestamps.
    """
    return replay_topics(spark, data, new_folder(spark, "encoded-topics")).drop(
        "arrived_at"
    )


def _filter_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return spread(records.filter(col("topic").isin(*topics)))


def _with_variant_fields(decoded: DataFrame) -> DataFrame:
    """Add variant fields as ``members``, reparsing only the few parseable records that have a null decoded field."""
    completeness_checks = (
        when(col("topic") == topic, all_not_null(*map(decoded_column, fields)))
        for topic, fields in TOPIC_FIELDS.items()
    )
    to_reparse = decoded.withColumn(
        "payload", when(~coalesce(*completeness_checks), col("payload"))
    )
    return with_parsed_object(
        to_reparse, "members", "payload", get_topic_fields(DATA_TOPICS), untyped=True
    )


def _classify_field_state(field: str) -> Column:
    return expr(f"""CASE
            WHEN {decoded_column(field)} IS NOT NULL THEN 'valid'
            WHEN members.{field} IS NULL THEN 'missing'
            WHEN is_variant_null(members.{field}) THEN 'explicit_null'
            ELSE 'invalid'
        END""")
