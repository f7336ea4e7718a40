"""Read polled API snapshots. Each response body contains all records so far from a feed's latest session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from pitwall.functions.strict_json import with_parsed_object_array
from pitwall.operators.running import (
    WindowFrame,
    greatest,
    nearest,
    with_running_aggregates,
)
from pitwall.operators.slices import Slices, find_slices
from pitwall.parallel import spread
from pitwall.sources.topics import (
    DATA_TOPICS,
    extract_declared_fields,
    get_topic_fields,
)

FEED_KEY = ["feed_id"]
POLL_ORDER = ["snapshot_id"]
ELEMENT_ORDER = ["snapshot_id", "element_index"]

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
HTTP_ERROR = "http_error"

# The endpoint whose first element identifies a feed's current session.
SESSION_ENDPOINT = "race_control"


def parse_bodies(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``body`` with its parsed ``elements`` and the poll's ``outcome``. Failed polls are not parsed."""
    parsed = with_parsed_object_array(
        snapshots, "elements", "if(http_status = 200, body, NULL)", fields
    )
    outcome = expr(f"""CASE
            WHEN http_status IS DISTINCT FROM 200 THEN '{HTTP_ERROR}'
            WHEN elements IS NULL THEN '{MALFORMED}'
            WHEN size(elements) = 0 THEN '{EMPTY}'
            ELSE '{OK}'
        END""")
    return parsed.withColumn("outcome", outcome).drop("body")


def explode_elements(
    parsed: DataFrame,
    fields: Sequence[str],
    keep_unusable: bool = False,
    start: str | None = None,
) -> DataFrame:
    """Return one row per element, with its ``element_index`` and the fields declared for its endpoint.

    With ``keep_unusable``, a snapshot without elements produces one row with a null index. ``start`` names a
    column holding the first index to include; earlier elements are skipped.
    """
    explode = posexplode_outer if keep_unusable else posexplode
    selected_elements = expr(
        f"slice(elements, int({start}) + 1, size(elements))" if start else "elements"
    )
    elements = parsed.select(
        "*", explode(selected_elements).alias("element_index", "_element")
    )
    if start:
        elements = elements.withColumn(
            "element_index", expr(f"element_index + int({start})")
        )
    values = extract_declared_fields("_element", "endpoint", fields)
    return elements.withColumns(values).drop("elements", "_element")


def extract_snapshot_elements(
    snapshots: DataFrame,
    endpoints: Sequence[str] = DATA_TOPICS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the elements of valid snapshots for the given endpoints, with raw timestamps in ``time_text``."""
    fields = fields or get_topic_fields(endpoints)
    return explode_elements(
        parse_bodies(snapshots.filter(col("endpoint").isin(*endpoints)), fields), fields
    )


def compute_feed_slices(snapshots: DataFrame) -> Slices:
    """Compute slice boundaries for long feeds without parsing. They apply to any data derived from the snapshots."""
    return find_slices(snapshots, FEED_KEY, POLL_ORDER)


def summarise_polls(snapshots: DataFrame) -> DataFrame:
    """Return one summary row per snapshot: its ``outcome``, ``record_count`` and first element's ``session_key``."""
    return parse_bodies(spread(snapshots), ["session_key"]).select(
        *("snapshot_id", "feed_id", "endpoint", "fetched_at", "outcome"),
        coalesce(array_size("elements"), lit(0)).cast("bigint").alias("record_count"),
        get("elements", 0)["session_key"].alias("session_key"),
    )


def identifies_session() -> Column:
    """Return a predicate for polls that identify the feed's session. Failed and empty polls never match."""
    return (col("endpoint") == SESSION_ENDPOINT) & (col("outcome") == OK)


def with_session_starts(polls: DataFrame, slices: Slices) -> DataFrame:
    """Add ``previous_session_key`` and ``starts_session``.

    A poll that identifies a session starts a new one if its key differs from the previous key, or none was known.
    """
    reported_session = when(identifies_session(), struct("session_key"))
    with_previous = with_running_aggregates(
        polls,
        FEED_KEY,
        POLL_ORDER,
        slices,
        _previous=nearest(reported_session, WindowFrame.BEFORE),
    )
    previous_key = col("_previous.session_key")
    is_same_session = coalesce(previous_key == col("session_key"), lit(False))
    session_columns = {
        "previous_session_key": previous_key,
        "starts_session": identifies_session() & ~is_same_session,
    }
    return with_previous.withColumns(session_columns).drop("_previous")


def with_cursors(polls: DataFrame, slices: Slices) -> DataFrame:
    """Add the session start columns and each poll's ``epoch`` and ``cursor``.

    The epoch is the ID of the snapshot that last started a session in the feed, or null before the first start.
    The cursor is the endpoint's maximum record count earlier in the epoch: elements at or after that
    index are new. Polls restored from an earlier batch supply their epoch in ``known_epoch``.
    """
    epoch_marker = when(col("starts_session"), col("snapshot_id"))
    if "known_epoch" in polls.columns:
        epoch_marker = coalesce("known_epoch", epoch_marker)
    with_epoch = with_running_aggregates(
        with_session_starts(polls, slices),
        FEED_KEY,
        POLL_ORDER,
        slices,
        epoch=greatest(epoch_marker),
    )
    max_previous_count = greatest(col("record_count"), WindowFrame.BEFORE)
    with_cursor = with_running_aggregates(
        with_epoch,
        [*FEED_KEY, "epoch", "endpoint"],
        POLL_ORDER,
        slices,
        cursor=max_previous_count,
    )
    return with_cursor.fillna({"cursor": 0})
