"""Schema drift detection: compare the JSON fields in the sources with the declared schemas."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    translate,
    when,
)

from pitwall.functions.strict_json import with_json_field_types
from pitwall.operators.joins import union_by_name
from pitwall.parallel import spread
from pitwall.schemas import TOPIC_FIELDS
from pitwall.sources.tables import read_table


def profile_json_fields(snapshots: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Count the records of both sources by topic, top-level field and JSON type. Each JSON string is parsed once."""
    bodies = snapshots.filter("http_status = 200").select(
        "endpoint", "fetched_at", "body"
    )
    payloads = topic_records.select(
        "topic", "arrived_at", concat(lit("["), "payload", lit("]"))
    )
    raw_json = union_by_name(
        spread(
            df.toDF("topic", "seen_at", "text").filter(col("topic").isin(*TOPIC_FIELDS))
        ).withColumn("source_table", lit(name))
        for name, df in (("api_snapshots", bodies), ("topic_records", payloads))
    )
    parsed = with_json_field_types(raw_json, "objects", "text").filter(
        "source_table = 'api_snapshots' OR size(objects) = 1"
    )
    json_fields = parsed.select(
        "source_table", "topic", "seen_at", inline(flatten("objects"))
    )
    group_keys = "source_table", "topic", "member_name", "json_type"
    counts = json_fields.groupBy(*group_keys).agg(
        count("*").alias("records"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )
    lower_name = translate("member_name", ascii_uppercase, ascii_lowercase)
    status = when(_is_declared_field(col("member_name")), "declared").when(
        _is_declared_field(lower_name), "case_variant"
    )
    return counts.select(
        *group_keys,
        status.otherwise("undeclared").alias("status"),
        "records",
        "first_seen",
        "last_seen",
    )


def source_schema_drift(spark: SparkSession, data: str) -> DataFrame:
    """List the JSON fields in the API and topics, and when each first appeared, to detect new fields or type changes.

    Returns one row per source, topic, field and JSON type. A field is ``declared``, a ``case_variant`` of a
    declared field, or ``undeclared``.
    """
    return profile_json_fields(
        read_table(spark, data, "api_snapshots"),
        read_table(spark, data, "topic_records"),
    )


def _is_declared_field(name: Column) -> Column:
    return coalesce(
        *(
            when(col("topic") == topic, name.isin(fields))
            for topic, fields in TOPIC_FIELDS.items()
        )
    )
