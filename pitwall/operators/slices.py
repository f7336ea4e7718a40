"""Range partitioning of skewed keys into ordered slices of roughly equal size.

Sampling identifies the keys that are too large for one task and where to split
them. The sample only determines the boundaries: every row belongs to exactly one
slice, and results never depend on which boundaries are chosen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    lit,
    rand,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from pitwall.sizes import STORED_BYTES_PER_ROW, largest_input_bytes
from pitwall.workspace import cached

SLICE_COLUMN = "_slice"
SLICE_ROWS_CONF = "spark.pitwall.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
SKEW_THRESHOLD_CONF = "spark.pitwall.crowdedShare"
MAX_CUTS = 2**15

# Slicing takes two extra passes over the data, which is not worthwhile for only a few slices.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 8
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SliceBoundary(NamedTuple):
    """A slice's key hash and lower bound. ``point`` holds the key and order columns as JSON."""

    key_hash: int
    point: str


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for all skewed keys. ``cuts`` is sorted ascending, and empty if every key fits in one task.

    The boundaries can be reused for DataFrames derived from the sampled one, and for finer-grained keys.
    """

    keys: Sequence[str]
    point_type: StructType
    cuts: Sequence[SliceBoundary] = ()

    @property
    def key_hash(self) -> str:
        """The SQL expression that hashes a row's key, with casts so that integer width does not affect the hash."""
        cast_keys = (
            f"try_cast(`{key}` AS {self.point_type[key].dataType.simpleString()})"
            for key in self.keys
        )
        return f"xxhash64({', '.join(['0', *cast_keys])})"

    @property
    def is_cut(self) -> Column:
        """Whether a row has a skewed key."""
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary.key_hash for boundary in self.cuts})
        )
        return expr(f"{self.key_hash} IN ({hashes})" if hashes else "false")

    @property
    def most_per_key(self) -> int:
        """The maximum number of slices for any key."""
        return 1 + max(
            Counter(boundary.key_hash for boundary in self.cuts).values(), default=0
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``, a slice ID that increases in sort order for skewed keys and is 0 for all others.

        The ID is found by binary search. Each step is a projection over one level of the search tree, so that
        the search runs in generated code and each boundary appears in the query plan only once.
        """
        node_index = col(SLICE_COLUMN)
        sort_key = when(self.is_cut, struct(*self.point_type.names))
        sliced = df.withColumns({"_point": sort_key, SLICE_COLUMN: lit(0)})
        for height in reversed(range(len(self.cuts).bit_length())):
            level_json = ",".join(
                boundary.point
                for boundary in self.cuts[2**height - 1 :: 2 ** (height + 1)]
            )
            pivot = get(
                from_json(
                    lit(f"[{level_json}]"),
                    ArrayType(self.point_type),
                    _JSON_TIMESTAMP_OPTIONS,
                ),
                node_index,
            )
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                node_index * 2 + when(col("_point") >= pivot, 1).otherwise(0),
            )
        return sliced.drop("_point")


def fits_one_task(df: DataFrame, row_count: int | None = None) -> bool:
    """Return whether ``df`` is small enough to skip skew handling, based on its row count or input size."""
    if row_count is None:
        row_count = largest_input_bytes(df) // STORED_BYTES_PER_ROW
    return row_count <= _SLICES_PER_TASK * _get_rows_per_slice(df)


def find_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] = (),
    row_count: int | None = None,
) -> Slices:
    """Compute slice boundaries for every skewed key. Pass ``row_count`` if it is known.

    A key is skewed if it has more rows than one slice and would fill an average shuffle partition alone,
    or holds more than ``spark.pitwall.crowdedShare`` of the rows if that is set. The target slice size is
    ``spark.pitwall.sliceRows`` rows, or more if needed to stay within ``MAX_CUTS`` boundaries. This eagerly
    samples the key and order columns, and collects only the boundaries to the driver.
    """
    sort_keys = df.select(*keys, *order_cols)
    empty_slices = Slices(keys, sort_keys.schema)
    if fits_one_task(df, row_count):
        return empty_slices

    rows_per_slice = _get_rows_per_slice(df)
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    with cached(sort_keys.sample(stride / rows_per_slice, seed=0)) as sample:
        downsampled, size = _downsample(sample, MAX_CUTS * stride)
        key_window = Window.partitionBy(*keys)
        is_skewed = F.count("*").over(key_window) > _get_skew_threshold(df) * size
        is_stride_end = (
            row_number().over(key_window.orderBy(*sort_keys.columns)) % stride == 0
        )
        slice_starts = downsampled.withColumn(
            "_is_start", is_skewed & is_stride_end
        ).filter("_is_start")
        boundary_json = to_json(struct(*sort_keys.columns), _JSON_TIMESTAMP_OPTIONS)
        boundary_rows = (
            slice_starts.orderBy(*sort_keys.columns)
            .select(expr(empty_slices.key_hash), boundary_json)
            .take(MAX_CUTS)
        )
    return Slices(
        keys, sort_keys.schema, [SliceBoundary(*row) for row in boundary_rows]
    )


def _get_rows_per_slice(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def _get_skew_threshold(df: DataFrame) -> float:
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return float(spark.conf.get(SKEW_THRESHOLD_CONF, str(1 / num_tasks)))


def _downsample(sample: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return up to ``size`` random rows and their count. Partitions are sampled first to keep the final task small."""
    count = sample.count()
    if count <= size:
        return sample, count
    return (
        sample.sample(min(2 * size / count, 1.0), seed=1)
        .orderBy(rand(seed=2))
        .limit(size),
        size,
    )
