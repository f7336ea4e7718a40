"""The store: a lap table upserted by lap key, and an append-only message table.

Row ids increase monotonically across writes, and the warehouse sync uses them as its cursor.
A store is backed by a directory, or by a database if its location is a ``jdbc:`` URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from pitwall.operators.joins import union_by_name
from pitwall.operators.running import with_row_number
from pitwall.operators.slices import find_slices
from pitwall.schemas import (
    EMPTY_ENVELOPE,
    LAP_KEY,
    LAP_TABLE,
    MESSAGE_TABLE,
    Envelope,
    store_schema,
)
from pitwall.sinks.constraints import TABLE_CONSTRAINTS
from pitwall.sinks.locations import Table, open_table
from pitwall.workspace import materialise


def open_store_table(
    spark: SparkSession,
    location: str,
    name: str,
    envelope: Envelope = EMPTY_ENVELOPE,
    zoneless: bool = False,
) -> Table:
    """Open the lap or message table of the store at ``location``."""
    key = [*envelope.scope, *LAP_KEY] if name == LAP_TABLE else []
    return open_table(
        spark,
        location,
        name,
        store_schema(name, envelope, zoneless),
        key,
        TABLE_CONSTRAINTS[name],
    )


class IdAllocator:
    """Allocates positive ids above a table's maximum. Assumes a single writer, so the maximum is read only once."""

    def __init__(self, table: Table, column: str = "id"):
        self._table = table
        self._column = column

    @cached_property
    def last(self) -> int:
        """The highest allocated id, or 0 if there is none."""
        return max(self._table.greatest(self._column), 0)

    def assign(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign the next ids in ``order_by`` order. ``df`` is evaluated several times, so materialise it first."""
        row_count = df.count()
        numbered_df = with_row_number(
            df, [], order_by, "_number", find_slices(df, [], order_by, row_count)
        )
        with_ids_df = numbered_df.withColumn(
            self._column, col("_number") + self.last
        ).drop("_number")
        self.last += row_count
        return with_ids_df


class LapStore:
    """The lap table, with one row per lap key."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        envelope: Envelope = EMPTY_ENVELOPE,
        zoneless: bool = False,
    ):
        self.table = open_store_table(spark, location, LAP_TABLE, envelope, zoneless)
        self.ids = IdAllocator(self.table)
        self._id_order = [*envelope.arrival, "date_start", *self.table.key]

    def upsert(
        self,
        laps_df: DataFrame,
        token: str | None = None,
        covering: DataFrame | None = None,
    ) -> None:
        """Insert new laps and update changed ones, preserving their ids. Unchanged laps are not rewritten.

        ``laps_df`` must be unique by key. ``covering`` contains those keys and any others that were recomputed:
        stored laps whose key is in ``covering`` but not in ``laps_df`` are deleted.
        """
        key = self.table.key
        value_struct = struct(
            *(name for name in self.table.schema.names if name not in ("id", *key))
        )
        incoming_df = laps_df.select(*key, value_struct.alias("offered"))
        if covering is None:
            covering = incoming_df = materialise(incoming_df)
        existing_df = self.table.lookup(covering.select(*key)).select(
            *key, "id", value_struct.alias("stored")
        )
        diff_df = incoming_df.join(existing_df, key, "full").filter(
            "offered IS DISTINCT FROM stored"
        )
        changes_df = materialise(
            diff_df.selectExpr("id", *key, "offered.*", "offered IS NULL AS is_gone")
        )
        inserts_df = self.ids.assign(changes_df.filter("id IS NULL"), self._id_order)
        updates_df = changes_df.filter("id IS NOT NULL AND NOT is_gone")
        self.table.write(
            union_by_name([inserts_df, updates_df]),
            token,
            remove=changes_df.filter("is_gone"),
        )


class MessageStore:
    """The message table, deduplicated by arrival columns, so distinct records with the same text are kept."""

    def __init__(self, spark: SparkSession, location: str, envelope: Envelope):
        self.table = open_store_table(spark, location, MESSAGE_TABLE, envelope)
        self._ids = IdAllocator(self.table)
        self._arrival = list(envelope.arrival)

    def append(self, messages_df: DataFrame, token: str | None = None) -> None:
        """Append records that are not already in the table, assigning ids in arrival order."""
        existing_df = self.table.lookup(messages_df.select(*self._arrival))
        new_df = materialise(
            messages_df.dropDuplicates(self._arrival).join(
                existing_df, self._arrival, "left_anti"
            )
        )
        self.table.write(self._ids.assign(new_df, self._arrival), token)
