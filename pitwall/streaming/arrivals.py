"""Split backlogs by arrival order and detect out-of-order deliveries across micro-batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from pitwall.operators.running import with_row_number
from pitwall.schemas import build_schema
from pitwall.sinks.table import ParquetTable, any_table_has_token
from pitwall.workspace import new_folder, save

ROWS_PER_BATCH_SETTING = "spark.pitwall.rowsPerBatch"


class ArrivalOrderError(RuntimeError):
    """Raised when a delivered record does not follow the last consumed record for its key in arrival order."""


def split_batch(
    batch: DataFrame, token: str, arrival_column: str, state: str, output: str
) -> Iterator[tuple[DataFrame, str]]:
    """Split a batch by ascending ``arrival_column`` into chunks of about ``spark.pitwall.rowsPerBatch`` rows.

    Each chunk is yielded with its own token. A replayed batch is split the same way even if the setting has changed:
    the boundaries are persisted first, and a batch already written unsplit to any table is never split.
    """
    spark = batch.sparkSession
    boundary_table = ParquetTable(spark, f"{state}/cuts", build_schema(arrival_column))
    rows_per_batch = int(spark.conf.get(ROWS_PER_BATCH_SETTING, "0"))
    if (
        rows_per_batch
        and batch.count() > rows_per_batch
        and not any(any_table_has_token(spark, path, token) for path in (state, output))
    ):
        numbered = with_row_number(
            batch.select(arrival_column), [], [arrival_column], "number"
        )
        boundary_table.replace(
            numbered.filter(f"number > 1 AND (number - 1) % {rows_per_batch} = 0"),
            token,
        )
    if not boundary_table.has(token):
        yield batch, token
        return
    # Filters are not pushed down to a micro-batch's source files. A sorted copy lets each step skip data outside its range.
    backlog = save(
        batch.sortWithinPartitions(arrival_column), new_folder(spark, "backlog")
    )
    boundaries = sorted(
        {row[arrival_column] for row in boundary_table.written(token).collect()}
    )
    for step, (start, end) in enumerate(pairwise([-(2**63), *boundaries, 2**63])):
        yield backlog.filter(
            col(arrival_column).between(start, end - 1)
        ), f"{token}-step{step}"


def validate_arrival_order(
    batch: DataFrame,
    high_water_marks: DataFrame,
    keys: Sequence[str],
    arrival_column: str,
) -> None:
    """Raise :class:`ArrivalOrderError` if any record's arrival value is at or below its key's high-water mark."""
    earliest_arrivals = batch.groupBy(*keys).agg(
        F.min(arrival_column).alias("delivered")
    )
    joined = earliest_arrivals.join(
        high_water_marks.select(*keys, col(arrival_column).alias("consumed")),
        list(keys),
    )
    if violation := joined.filter("delivered <= consumed").first():
        raise ArrivalOrderError(
            f"a delivery breaks the order of {arrival_column}: {violation.asDict()}; start the job with new state and output"
        )


class ArrivalTracker:
    """Tracks each key's high-water mark: the latest arrival value that a job has consumed."""

    def __init__(
        self, spark: SparkSession, state: str, keys: Sequence[str], arrival_column: str
    ):
        self._keys = list(keys)
        self._arrival = arrival_column
        self._table = ParquetTable(
            spark, f"{state}/consumed", build_schema(*keys, arrival_column), keys
        )

    def require_order(self, batch: DataFrame, token: str) -> None:
        """Raise :class:`ArrivalOrderError` if the batch contains a record that belongs in an earlier batch."""
        high_water_marks = self._table.lookup(batch.select(*self._keys), before=token)
        validate_arrival_order(batch, high_water_marks, self._keys, self._arrival)

    def advance(self, batch: DataFrame, token: str) -> None:
        """Advance the high-water marks to record the batch as consumed."""
        arrivals = batch.select(*self._keys, self._arrival)
        high_water_marks = self._table.lookup(batch.select(*self._keys), before=token)
        latest_arrival = F.max(self._arrival).alias(self._arrival)
        self._table.write(
            arrivals.union(high_water_marks).groupBy(*self._keys).agg(latest_arrival),
            token,
        )

    def waiting(self, records: DataFrame) -> DataFrame:
        """Return the records that have not been consumed yet."""
        high_water_marks = self._table.read().withColumnRenamed(
            self._arrival, "_consumed"
        )
        is_pending = isnull("_consumed") | (col(self._arrival) > col("_consumed"))
        return (
            records.join(high_water_marks, self._keys, "left")
            .filter(is_pending)
            .drop("_consumed")
        )
