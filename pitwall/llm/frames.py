"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.llm.batches import SLICE_BYTES, iter_byte_slices
from pitwall.operators.joins import broadcast_if_small, splittable
from pitwall.parallel import spread
from pitwall.sizes import largest_input_bytes
from pitwall.workspace import materialise

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_BYTES_PER_TASK = 8 * 2**20


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema_ddl: str,
    input_cols: Sequence[str | Column] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to Arrow arrays of ``input_cols``, one value per row.

    Each call receives about ``slice_bytes`` of the first input column. Only the input columns are sent to Python.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    def compute_in_slices(*columns):
        results = (
            compute(*(column[part] for column in columns))
            for part in iter_byte_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.record_batch(list(result), schema=schema).to_struct_array()
                for result in results
            ]
        )

    result = arrow_udf(compute_in_slices, StructType.fromDDL(schema_ddl))(*input_cols)
    replaced_cols = [df[name] for name in df.columns if name.lower() in schema.names]
    # The generator blocks predicate pushdown, so downstream filters cannot cause the UDF to be evaluated twice.
    return df.select("*", inline(array(result))).drop(*replaced_cols)


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a corpus read from one small file, which would otherwise be processed by a single task."""
    return spread(docs) if len(docs.inputFiles()) == 1 else docs


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files immediately.

    A small result with many partitions is coalesced so that fewer tasks read it back.
    """
    spark = df.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        checkpointed_df = materialise(df.select("*"))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    n_partitions = largest_input_bytes(checkpointed_df) // _MIN_BYTES_PER_TASK
    return checkpointed_df.coalesce(
        max(n_partitions, spark.sparkContext.defaultParallelism)
    )


def prepare_skew_join_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join on skewed keys: broadcast it if small, otherwise make it splittable.

    ``df`` should be checkpointed with :func:`settle`, or be a reduction of such a DataFrame.
    """
    return broadcast_if_small(df, otherwise=splittable)


def fingerprint(text: str | Column) -> Column:
    """Return a 128-bit hash to shuffle in place of the full text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even when their ids are null or duplicated."""
    return fingerprint(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Referencing it inside a lambda would evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]
