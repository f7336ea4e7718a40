"""Size-limited training samples and the holdout split for classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

_NUM_SALTS = 256


def held_out() -> Column:
    """Return a predicate for the holdout split, the 25% of IDs excluded from training. Null IDs are not held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def sample_texts(
    labelled_df: DataFrame, max_documents: int, max_bytes: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_documents`` distinct (``text``, ``label``) rows, totalling at most ``max_bytes`` of text.

    Rows are selected in hash order, so the sample does not depend on partitioning. If ``balanced`` is set, labels
    are sampled round-robin. Texts that exceed the remaining byte budget are skipped, never truncated.
    """
    hashed_df = (
        labelled_df.select("text", "label")
        .dropna()
        .withColumn("draw", xxhash64("text", "label"))
    )
    sizes_df = hashed_df.select(
        "label", "draw", octet_length("text").alias("bytes")
    ).distinct()
    sort_cols = ["draw"]
    if balanced:
        # Salt the window partitions to avoid skew, since one label may account for most of the corpus.
        salted_window = Window.partitionBy(
            "label", pmod("draw", lit(_NUM_SALTS))
        ).orderBy("draw")
        sizes_df = sizes_df.withColumn("turn", row_number().over(salted_window))
        sort_cols = ["turn", "draw"]
    sampled_hashes = []
    for row in sizes_df.orderBy(*sort_cols).take(max_documents):
        if row.bytes <= max_bytes:
            sampled_hashes.append(row.draw)
            max_bytes -= row.bytes
    sampled_hashes_df = hashed_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(sampled_hashes, pa.int64())})
    )
    return hashed_df.join(broadcast(sampled_hashes_df), "draw", "left_semi").distinct()
