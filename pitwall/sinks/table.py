"""A Parquet table with atomic, idempotent writes.

``foreachBatch`` may deliver a batch twice, and plain Parquet has no upsert. Each write is
therefore staged in a hidden directory and committed by a rename. The final name contains
the write number and the caller's idempotency token; a write whose token is already committed
is skipped. Files are never modified or deleted, so a DataFrame read before a write keeps its
snapshot, and the cost of a write depends on its own rows rather than on the table size.

A table requires a single writer at a time and a file system with atomic directory renames.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull
from pyspark.sql.types import StructField, StructType

from pitwall.files import Location
from pitwall.operators.joins import semi_join, union_by_name
from pitwall.operators.slices import fits_one_task
from pitwall.schemas import BIGINT, BOOLEAN, build_schema
from pitwall.workspace import materialise

WRITE_NUMBER_COLUMN = "_write"
TOMBSTONE_COLUMN = "_removed"

# A streaming job's checkpoint directory, located next to its tables.
CHECKPOINT_FOLDER = "checkpoint"

# Compaction interval, in writes. Compacted parts are compacted again by the same factor, so reads scan few parts.
MERGE_EVERY = 16

_PART_NAME_PATTERN = re.compile(r"(?:write|merge)-(\d+)-(\d+)-(.+)")
_PENDING_NAME_PATTERN = re.compile(r"_pending-(\d+)-.+")


class _Part(NamedTuple):
    """A committed directory covering the write numbers ``first`` to ``last``."""

    name: str
    first: int
    last: int
    token: str


def new_write_token() -> str:
    """Generate a unique idempotency token for a write that is not a retry."""
    return uuid.uuid4().hex


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so unions and joins with it are pruned from the plan."""
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A null in a non-nullable column fails the job."""

    def build_cast_expr(field: StructField) -> str:
        cast_expr = f"cast(`{field.name}` AS {field.dataType.simpleString()})"
        return (
            cast_expr
            if field.nullable
            else f"coalesce({cast_expr}, raise_error('{field.name} is required'))"
        )

    return df.selectExpr(
        *(f"{build_cast_expr(field)} AS `{field.name}`" for field in schema)
    )


def is_above_cursor(cursor: int | None) -> Column:
    """Return the predicate ``id > cursor``, or one that matches all rows if ``cursor`` is None."""
    return lit(True) if cursor is None else col("id") > cursor


def is_table(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` has committed :class:`ParquetTable` parts. Plain Parquet files do not count."""
    return bool(_list_committed_parts(Location(spark, location)))


def require_all_writes(spark: SparkSession, location: str) -> None:
    """Raise if any of a table's writes have expired, since a new stream would silently miss them."""
    parts = _list_committed_parts(Location(spark, location))
    if parts and sum(part.name.startswith("write-") for part in parts) < parts[0].last:
        raise LookupError(
            f"early writes of {location} have expired, so a new stream cannot read it from its start"
        )


def read_last_write(spark: SparkSession, location: str) -> DataFrame:
    """Read a table's latest write, which is the full table if it is only ever overwritten."""
    parts = _list_committed_parts(Location(spark, location))
    if not parts:
        raise FileNotFoundError(f"nothing has been written to {location}")
    return spark.read.parquet(f"{location}/{parts[0].name}").drop(
        WRITE_NUMBER_COLUMN, TOMBSTONE_COLUMN
    )


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """List directories that reads no longer use, in all tables at or below ``location``, for retention cleanup.

    Includes abandoned partial writes, and excludes directories needed to retry a table's latest write.
    A stream reading a table needs each write until it has processed it, and no new stream can start once
    any write has expired.
    """
    superseded = []
    for folder, parts in _walk_tables(spark, location):
        latest_parts = [part for part in parts if part.last == parts[0].last]
        retained = {
            *latest_parts,
            *_select_active_parts(parts),
            *_select_active_parts(parts, before=parts[0].token),
        }
        pending = filter(None, map(_PENDING_NAME_PATTERN.fullmatch, folder.children()))
        superseded += [
            f"{folder.uri}/{part.name}" for part in parts if part not in retained
        ]
        superseded += [
            f"{folder.uri}/{match[0]}"
            for match in pending
            if int(match[1]) < parts[0].last
        ]
    return superseded


def any_table_has_token(spark: SparkSession, location: str, token: str) -> bool:
    """Return whether any table at or below ``location`` has committed a write with ``token``."""
    return any(
        part.token == token
        for _, parts in _walk_tables(spark, location)
        for part in parts
    )


class ParquetTable:
    """A Parquet table at ``location``. Writes upsert by ``key``, or append if there is no key.

    Files are sorted by ``sorted_by``, which defaults to the key, so :meth:`lookup` can skip most of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.key = list(key)
        self._sorted_by = list(sorted_by or key)
        self._file_schema = StructType(
            [
                *schema,
                *build_schema(
                    **{WRITE_NUMBER_COLUMN: BIGINT, TOMBSTONE_COLUMN: BOOLEAN}
                ),
            ]
        )
        self._folder = Location(spark, location)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write with token ``before``; empty if never written."""
        return self._rows(self._current_parts(before))

    def read_above(self, cursor: int | None) -> DataFrame:
        """Read rows with ``id`` greater than ``cursor``."""
        return self.read().filter(is_above_cursor(cursor))

    def lookup(
        self,
        keys_df: DataFrame,
        before: str | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Semi-join the table on all columns of ``keys_df``, which must be key columns if the table has a key.

        For a large table the result is materialised eagerly, so reusing it does not rescan the table. Pass
        predicates as ``where`` to push them down to the scan.
        """
        matched_df = self._rows(self._current_parts(before), keys_df).filter(where)
        return matched_df if fits_one_task(matched_df) else materialise(matched_df)

    def has(self, token: str) -> bool:
        """Return whether a write with ``token`` has been committed."""
        return any(part.token == token for part in _list_committed_parts(self._folder))

    def written(self, token: str) -> DataFrame:
        """Return the rows added by the write with ``token``."""
        return self._rows(
            [
                part
                for part in _list_committed_parts(self._folder)
                if part.token == token
            ]
        )

    def greatest(self, column: str) -> int:
        """Return the maximum value written to a column, including deleted rows, or 0 if there is none."""
        parts = self._current_parts()
        return (
            self._files(parts).agg(zeroifnull(F.max(column))).first()[0] if parts else 0
        )

    def stream(self) -> DataFrame:
        """Read all writes as a stream, including ``WRITE_NUMBER_COLUMN`` and ``TOMBSTONE_COLUMN``."""
        return self.spark.readStream.schema(self._file_schema).parquet(
            f"{self.location}/write-*"
        )

    def write(
        self, df: DataFrame, token: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Append or upsert ``df`` and delete the table rows in ``remove`` by key, in one commit."""
        changes_df = conform_to_schema(df, self.schema).withColumn(
            TOMBSTONE_COLUMN, lit(False)
        )
        if remove is not None:
            changes_df = union_by_name(
                [
                    changes_df,
                    conform_to_schema(remove, self.schema).withColumn(
                        TOMBSTONE_COLUMN, lit(True)
                    ),
                ]
            )
        self._commit(changes_df, token, replaces=False)

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Atomically overwrite the table with ``df``, creating the table if needed."""
        self._commit(
            conform_to_schema(df, self.schema).withColumn(TOMBSTONE_COLUMN, lit(False)),
            token,
            replaces=True,
        )

    def purge(self, df: DataFrame) -> None:
        """Rewrite the table without the ids in ``df``. A tombstone preserves the maximum ``id`` to prevent reuse."""
        retained_df = (
            self.read()
            .join(df.select("id"), "id", "left_anti")
            .withColumn(TOMBSTONE_COLUMN, lit(False))
        )
        tombstone_df = self.spark.range(1).select(
            lit(self.greatest("id")).alias("id"), lit(True).alias(TOMBSTONE_COLUMN)
        )
        self._commit(union_by_name([retained_df, tombstone_df]), None, replaces=True)

    def create(self) -> None:
        """Create the table directory, so that readers see an empty table rather than a missing one."""
        self._folder.make_folder()

    def _commit(self, changes_df: DataFrame, token: str | None, replaces: bool) -> None:
        parts = _list_committed_parts(self._folder)
        if any(part.token == token for part in parts):
            return
        write_number = parts[0].last + 1 if parts else 1
        first = 1 if replaces else write_number
        self._publish(
            changes_df.withColumn(WRITE_NUMBER_COLUMN, lit(write_number).cast(BIGINT)),
            "write",
            first,
            write_number,
            token,
        )
        if write_number % MERGE_EVERY == 0:
            self._merge_up_to(write_number)

    def _merge_up_to(self, write_number: int) -> None:
        span = MERGE_EVERY
        while write_number % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        parts = [
            part for part in self._current_parts() if part.last > write_number - span
        ]
        if len(parts) > 1:
            first = parts[-1].first
            keep_tombstones = lit(first > 1)
            compacted_df = self._changes(parts).filter(
                keep_tombstones | ~col(TOMBSTONE_COLUMN)
            )
            # Range partitioning gives each file its own key range; the hash spreads a skewed key over several files.
            self._publish(
                compacted_df.repartitionByRange(
                    *self._sorted_by, F.hash(*compacted_df.columns)
                ),
                "merge",
                first,
                write_number,
            )

    def _publish(
        self,
        changes_df: DataFrame,
        kind: str,
        first: int,
        last: int,
        token: str | None = None,
    ) -> None:
        pending_name = f"_pending-{last}-{new_write_token()}"
        sorted_df = (
            changes_df.sortWithinPartitions(*self._sorted_by)
            if self._sorted_by
            else changes_df
        )
        sorted_df.write.parquet(f"{self.location}/{pending_name}")
        self._folder.rename_child(
            pending_name, f"{kind}-{first:010}-{last:010}-{token or new_write_token()}"
        )

    def _current_parts(self, before: str | None = None) -> list[_Part]:
        return _select_active_parts(_list_committed_parts(self._folder), before)

    def _files(self, parts: Sequence[_Part]) -> DataFrame:
        return self.spark.read.schema(self._file_schema).parquet(
            *(f"{self.location}/{part.name}" for part in parts)
        )

    def _rows(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        return (
            self._changes(parts, keys_df)
            .filter(f"NOT {TOMBSTONE_COLUMN}")
            .drop(WRITE_NUMBER_COLUMN, TOMBSTONE_COLUMN)
        )

    def _changes(
        self, parts: Sequence[_Part], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows and tombstones in ``parts`` that are not superseded by a later write in ``parts``."""
        if not parts:
            return empty_dataframe(self.spark, self._file_schema)
        changes_df = (
            self._files(parts)
            if keys_df is None
            else semi_join(self._files(parts), keys_df)
        )
        if not self.key or len(parts) == 1:
            return changes_df
        # Exclude the oldest part from the aggregation: it supersedes nothing and is usually the largest.
        newer_df = changes_df.filter(col(WRITE_NUMBER_COLUMN) > parts[-1].last)
        latest_writes_df = newer_df.groupBy(*self.key).agg(
            F.max(WRITE_NUMBER_COLUMN).alias(WRITE_NUMBER_COLUMN)
        )
        keys_match = " AND ".join(
            f"old.`{column}` <=> new.`{column}`" for column in self.key
        )
        is_superseded = expr(
            f"{keys_match} AND old.{WRITE_NUMBER_COLUMN} < new.{WRITE_NUMBER_COLUMN}"
        )
        return changes_df.alias("old").join(
            latest_writes_df.alias("new"), is_superseded, "left_anti"
        )


def _walk_tables(
    spark: SparkSession, location: str
) -> Iterator[tuple[Location, list[_Part]]]:
    folder = Location(spark, location)
    if parts := _list_committed_parts(folder):
        yield folder, parts
    elif not folder.is_file():
        for name in folder.children():
            if name != CHECKPOINT_FOLDER:
                yield from _walk_tables(spark, f"{location}/{name}")


def _list_committed_parts(folder: Location) -> list[_Part]:
    """List a table's committed parts, newest first, breaking ties by widest write range."""
    matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, folder.children()))
    parts = (
        _Part(match[0], int(match[1]), int(match[2]), match[3]) for match in matches
    )
    return sorted(parts, key=lambda part: (-part.last, part.first))


def _select_active_parts(
    parts: Sequence[_Part], before: str | None = None
) -> list[_Part]:
    """Select non-overlapping parts covering all writes, or those preceding the token ``before``, newest first."""
    upper_bound = next((part.last for part in parts if part.token == before), math.inf)
    active_parts = []
    for part in parts:
        if part.last < upper_bound:
            active_parts.append(part)
            upper_bound = part.first
    return active_parts
