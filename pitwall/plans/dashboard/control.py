"""Race control analytics: flag periods, track status per lap, car mentions and message counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    trim,
    upper,
    when,
    zeroifnull,
)

from pitwall.functions.times import millis_between
from pitwall.functions.values import duration_ms, has_valid_lap_duration
from pitwall.operators.asof import asof_join
from pitwall.operators.joins import splittable
from pitwall.operators.latest import get_latest_per_key
from pitwall.operators.running import (
    WindowFrame,
    least,
    nearest,
    total,
    with_running_aggregates,
)
from pitwall.operators.slices import find_slices
from pitwall.schemas import CAR_KEY, LAP_KEY
from pitwall.sources.tables import read_table
from pitwall.workspace import materialise

# The flags that set the track status; CLEAR counts as GREEN.
STATUS_FLAGS = ["GREEN", "CLEAR", "YELLOW", "SC", "RED", "CHEQUERED"]
CAUTION_FLAGS = ["YELLOW", "SC", "RED"]

# Matches car mentions in messages: "CAR 44", or a list such as "CARS 1, 4 AND 16".
CAR_MENTION_PATTERN = r"(?i)\b(?:CAR +\d+|CARS +\d+(?:(?:, *| +AND +)\d+)*)"

_SESSION_KEYS = ["session_key"]


def get_status_messages(messages: DataFrame) -> DataFrame:
    """Derive the track ``status`` from timestamped flags, keeping the highest id per session and timestamp."""
    flag = upper(trim("flag"))
    flag_messages = messages.filter(isnotnull("date") & flag.isin(STATUS_FLAGS))
    status = when(flag == "CLEAR", "GREEN").otherwise(flag).alias("status")
    return materialise(
        get_latest_per_key(
            flag_messages.select("id", "session_key", "date", status),
            [*_SESSION_KEYS, "date"],
            ["id"],
        )
    )


def periods(messages: DataFrame) -> DataFrame:
    """Merge a session's consecutive equal statuses into periods. Each ends as the next starts; the last is open-ended."""
    statuses = get_status_messages(messages)
    slices = find_slices(statuses, _SESSION_KEYS, ["date"])
    aggregates = {
        "previous": nearest(col("status"), WindowFrame.BEFORE),
        "later": total(lit(1), WindowFrame.AFTER),
    }
    windowed = with_running_aggregates(
        statuses, _SESSION_KEYS, ["date"], slices, **aggregates
    )
    period_starts = windowed.filter("status IS DISTINCT FROM previous").withColumn(
        "to_go", zeroifnull("later") + 1
    )
    with_next_period = with_running_aggregates(
        period_starts,
        _SESSION_KEYS,
        ["date"],
        slices,
        following=nearest(struct("date", "to_go"), WindowFrame.AFTER),
    )
    return with_next_period.select(
        "session_key",
        col("date").alias("started_at"),
        "status",
        col("following.date").alias("ended_at"),
        millis_between("date", "following.date").alias("duration_ms"),
        (col("to_go") - zeroifnull("following.to_go")).alias("messages"),
    )


def flag_periods(spark: SparkSession, data: str) -> DataFrame:
    """Build each session's timeline of track status periods, such as green, yellow, safety car or red.

    Returns one row per period. Messages that repeat the status extend the period and are included in its count.
    """
    return periods(read_table(spark, data, "stored_control"))


def track_status(laps: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each lap's starting status and whether it overlaps a caution (null without a start or valid duration)."""
    caution_date = when(col("version.status").isin(CAUTION_FLAGS), col("version.date"))
    matched = asof_join(
        laps.select("id", *LAP_KEY, "date_start", "lap_duration"),
        get_status_messages(messages),
        _SESSION_KEYS,
        event_time="date_start",
        version_time="date",
        ties=["id"],
        carry=["status", "date"],
        next_caution=least(caution_date, WindowFrame.AFTER),
    )
    overlaps_caution = caution_date.isNotNull() | (
        millis_between("date_start", "next_caution") < duration_ms()
    )
    under_caution = when(
        isnotnull("date_start") & has_valid_lap_duration(),
        coalesce(overlaps_caution, lit(False)),
    )
    start_status = col("version.status").alias("start_status")
    return matched.select(
        "id", *LAP_KEY, start_status, under_caution.alias("under_caution")
    )


def laps_track_status(spark: SparkSession, data: str) -> DataFrame:
    """Label each lap with its track status, so that clean laps can be compared.

    Returns one row per stored lap. A caution is a yellow or red flag or the safety car.
    """
    return track_status(
        read_table(spark, data, "stored_laps"),
        read_table(spark, data, "stored_control"),
    )


def mentioned_cars(messages: DataFrame, laps: DataFrame) -> DataFrame:
    """Return one row per message and mentioned car, as-of joined to the car's most recently started lap, if any.

    The driver acronym comes from that lap, falling back to the car's last lap with a non-null acronym.
    """
    mention_text = array_join(
        regexp_extract_all("message", lit(CAR_MENTION_PATTERN), 0), " "
    )
    number_strings = regexp_extract_all(mention_text, lit(r"\d+"), 0)
    car_numbers = array_distinct(
        array_compact(transform(number_strings, lambda number: number.try_cast("int")))
    )
    mentions = messages.select(
        "id",
        "session_key",
        explode(car_numbers).alias("driver_number"),
        "date",
        "category",
        "flag",
    )
    matched = asof_join(
        mentions,
        laps,
        CAR_KEY,
        "date",
        "date_start",
        ["id"],
        ["lap_number", "position", "name_acronym"],
    )
    latest_acronym = max_by("name_acronym", "lap_number").alias("own")
    drivers = (
        laps.filter(isnotnull("name_acronym")).groupBy(*CAR_KEY).agg(latest_acronym)
    )
    driver_acronym = coalesce("version.name_acronym", "own").alias("name_acronym")
    with_driver = matched.join(splittable(drivers), CAR_KEY, "left")
    return with_driver.select(
        *mentions.columns, "version.lap_number", "version.position", driver_acronym
    )


def car_mentions(spark: SparkSession, data: str) -> DataFrame:
    """Attribute flags, incidents and stewards' decisions to the cars, drivers and laps that they concern.

    Returns one row per message and mentioned car. The lap is the car's latest as of the message, or null.
    """
    return mentioned_cars(
        read_table(spark, data, "stored_control"),
        read_table(spark, data, "stored_laps"),
    )


def message_summary(messages: DataFrame) -> DataFrame:
    """Return total and deduplicated message counts and the latest message per session, category and flag."""
    group_keys = ["session_key", "category", "flag"]
    deduplicated = messages.groupBy(*group_keys, "date", "message").agg(
        count("*").alias("copies"), F.max("id").alias("id")
    )
    return deduplicated.groupBy(*group_keys).agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("distinct_messages"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("message", struct("date", "id")).alias("latest_message"),
    )


def race_control_summary(spark: SparkSession, data: str) -> DataFrame:
    """Build the message panel: counts and the latest message per session, category and flag.

    ``distinct_messages`` counts a replayed message once. A null category or flag forms its own group.
    """
    return message_summary(read_table(spark, data, "stored_control"))
