"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact verification on full shingle sets.

Documents with identical shingle sets collapse into one *node*, and nodes with the same band key share a *bucket*.
Only connected components are needed, so the pairs within a bucket are never materialised:

1. Each node is verified against one pivot, the smallest node in one of its buckets. This connects a cluster of
   near-duplicates of any size with one comparison per member.
2. Buckets whose nodes now belong to a single component need no further work. In the rest, nodes outside the largest
   component are compared with all members in tiles of bounded size. Each task compares sketches, verifies the
   closest candidates first, skips those already connected, and returns only edges. Candidate pairs are therefore
   never dropped or shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pitwall.llm.frames import (
    with_arrow_columns,
    document_key,
    unique_column_name,
    prepare_skew_join_lookup,
    repartition_small_input,
    settle,
)
from pitwall.llm.linking import find_connected_components
from pitwall.llm.minhash import SimilarityConfig, hamming_distances
from pitwall.operators.joins import broadcast_if_small

BLOCK_BYTES = 2**20

# Fixed overhead added to each node's text size, so that a block is bounded in node count as well as bytes.
_NODE_BYTES = 512
# Buckets holding at least 1/N of a component are merged into one group, to avoid searching it once per band.
_MERGED_FROM_PART = 256
_CANDIDATES_PER_BATCH = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents into connected components by the Jaccard similarity of their shingle sets.

    The full text is split on ASCII whitespace, with A to Z lowercased. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest id), and ``kept`` (whether the two ids are equal).

    Texts that are null or have no words never match. Rows with a duplicate id are each grouped by their own text.
    ``component_id`` is null only if the group has no non-null id. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(docs, similarity, block_bytes).withColumn(
        "component_id", col("keeper.doc_id")
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one unchanged row per :func:`find_near_duplicates` group, choosing one with the smallest id."""
    key_col = unique_column_name(docs, "document_key")
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity, block_bytes)
        .filter("key = keeper.key")
        .select("key")
        .toDF(key_col)
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Add each row's canonical document as ``keeper``. Only rows with duplicates are processed until the final join."""
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    signatures = settle(
        _compute_signatures(repartition_small_input(keyed_docs), similarity)
    )
    non_empty = signatures.filter("n_shingles > 0")
    exact_duplicates = settle(
        _with_pivot(non_empty, "set_key")
        .filter("node != pivot")
        .select("node", "pivot")
    )
    nodes = non_empty.join(broadcast_if_small(exact_duplicates), "node", "left_anti")
    roots = find_connected_components(
        _SimilaritySearch(nodes, keyed_docs, similarity, block_bytes)
        .links()
        .union(exact_duplicates)
    )

    sort_key = struct(col("doc_id").isNull().alias("is_last"), "doc_id", "key")
    node_to_root = roots.union(roots.select("root", "root").distinct())
    members = settle(
        signatures.join(broadcast_if_small(node_to_root), "node").select(
            "node", "root", "doc_id", "key"
        )
    )
    canonical_lookup = members.join(
        prepare_skew_join_lookup(
            members.groupBy("root").agg(F.min(sort_key).alias("keeper"))
        ),
        "root",
    )
    assignments = signatures.join(
        broadcast_if_small(canonical_lookup.select("node", "keeper")), "node", "left"
    )
    return assignments.withColumn("keeper", coalesce("keeper", sort_key))


def _with_pivot(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once, adding the smallest node for that key as ``pivot``."""
    pivots = (
        df.groupBy(key)
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return df.join(broadcast_if_small(settle(pivots.drop("size"))), key)


def _compute_signatures(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> tuple:
        shingle_sets = similarity.shingle_sets(texts)
        bands, sketches = similarity.signatures(shingle_sets)
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(bands),
            list(sketches),
        )

    signatures = with_arrow_columns(
        keyed_docs,
        hash_batch,
        "n_shingles long, set_key binary, bands array<long>, sketch array<long>",
    )
    weight = octet_length("text").cast("long") + _NODE_BYTES
    return signatures.withColumns(
        {"weight": weight, "node": monotonically_increasing_id()}
    ).drop("text")


class _SimilaritySearch:
    """Finds edges between distinct shingle sets. Nodes that share no bucket are pruned in the first step."""

    def __init__(
        self,
        nodes: DataFrame,
        keyed_docs: DataFrame,
        similarity: SimilarityConfig,
        block_bytes: int,
    ):
        self._similarity = similarity
        self._block_bytes = block_bytes
        self._entries = settle(
            _with_pivot(
                nodes.select("node", explode("bands").alias("bucket")), "bucket"
            )
        )
        candidate_nodes = nodes.join(
            broadcast_if_small(self._entries.select("node").distinct()), "node"
        )
        self._sketches = settle(
            candidate_nodes.select("node", "key", "n_shingles", "weight", "sketch")
        )
        candidate_keys = broadcast_if_small(self._sketches.select("key", "node"))
        self._texts = settle(
            keyed_docs.join(candidate_keys, "key")
            .select("node", "text")
            .dropDuplicates(["node"])
        )

    def links(self) -> DataFrame:
        """Return enough edges between similar nodes to connect each component."""
        pivot_edges = settle(self._confirmed(self._pivot_pairs()))
        members = settle(self._open_groups(find_connected_components(pivot_edges)))
        block_counts = settle(self._count_blocks(members))
        if not (large_groups := block_counts.filter(col("outer") > 1)).isEmpty():
            isolated_nodes = self._loners(
                members.join(broadcast_if_small(large_groups), "group")
            )
            members = settle(
                members.join(isolated_nodes, ["group", "node"], "left_anti")
            )
            block_counts = settle(self._count_blocks(members))
        return pivot_edges.union(
            settle(
                self._search_tiles(
                    members.join(broadcast_if_small(block_counts), "group")
                )
            )
        )

    def _pivot_pairs(self) -> DataFrame:
        """Pair each node with its first pivot within ``usual_distance``, or the closest within ``max_distance``."""
        other_sketches = self._sketches.select(
            col("node").alias("other"), col("sketch").alias("other_sketch")
        )
        pairs = (
            self._entries.filter("node != pivot")
            .select("node", col("pivot").alias("other"))
            .distinct()
        )
        bit_counts = zip_with(
            "sketch",
            "other_sketch",
            lambda left, right: bit_count(left.bitwiseXOR(right)),
        )
        distance = aggregate(bit_counts, lit(0), lambda acc, x: acc + x)
        clamped_distance = greatest(
            distance, lit(self._similarity.usual_distance)
        ).alias("distance")
        sketch_pairs = pairs.join(other_sketches, "other").join(self._sketches, "node")
        best_pivots = sketch_pairs.groupBy("node").agg(
            F.min(struct(clamped_distance, "other")).alias("best")
        )
        return best_pivots.filter(
            col("best.distance") <= self._similarity.max_distance
        ).select("node", "best.other")

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        similarity = self._similarity

        def verify_pairs(texts: pa.Array, other_texts: pa.Array) -> tuple:
            set_pairs = zip(
                similarity.shingle_sets(texts), similarity.shingle_sets(other_texts)
            )
            return (
                np.concatenate(
                    [similarity.are_linked(left, [right]) for left, right in set_pairs]
                ),
            )

        text_pairs = pairs.join(self._texts.toDF("other", "other_text"), "other").join(
            self._texts, "node"
        )
        checked_pairs = with_arrow_columns(
            text_pairs, verify_pairs, "is_linked boolean", ["text", "other_text"]
        )
        return checked_pairs.filter("is_linked").select("node", "other")

    def _open_groups(self, roots: DataFrame) -> DataFrame:
        """Return the nodes of multi-component buckets by ``group``, flagging those in the largest component."""
        assignments = self._entries.join(broadcast_if_small(roots), "node", "left")
        assignments = assignments.select(
            "bucket", "node", coalesce("root", "node").alias("component")
        )
        member_counts = assignments.groupBy(
            "bucket", col("component").alias("largest")
        ).agg(count("*").alias("insiders"))
        buckets = member_counts.groupBy("bucket").agg(
            F.max(struct("insiders", "largest")).alias("top"), count("*")
        )
        buckets = (
            buckets.toDF("bucket", "top", "components")
            .filter("components > 1")
            .select("bucket", "top.*")
        )

        component_sizes = roots.groupBy(col("root").alias("largest")).agg(
            count("*").alias("size")
        )
        is_below_merge_threshold = col("insiders") * _MERGED_FROM_PART < col("size")
        group_key = (
            when(is_below_merge_threshold, col("bucket"))
            .otherwise(col("largest"))
            .alias("group")
        )
        buckets = buckets.join(
            prepare_skew_join_lookup(component_sizes), "largest", "left"
        ).select("bucket", "largest", group_key)
        members = assignments.join(prepare_skew_join_lookup(buckets), "bucket")
        members = members.selectExpr(
            "`group`", "node", "component", "component = largest AS is_inside"
        ).distinct()
        return members.join(
            broadcast_if_small(self._sketches.select("node", "weight")), "node"
        )

    def _count_blocks(self, members: DataFrame) -> DataFrame:
        """Count each group's blocks for nodes outside (``outer``) and inside (``inner``) its largest component."""

        def count_blocks_where(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("weight")).otherwise(0)) / self._block_bytes
            )

        block_counts = count_blocks_where(~col("is_inside")).alias(
            "outer"
        ), count_blocks_where(col("is_inside")).alias("inner")
        return members.groupBy("group").agg(*block_counts).filter(col("outer") > 0)

    def _loners(self, members: DataFrame) -> DataFrame:
        """Return the members of large groups that have too many unique shingles to match any other member.

        Large groups tend to consist of dissimilar documents that share a passage. This filter prunes them in linear
        time without false negatives.
        """
        similarity = self._similarity

        def compute_shingles(texts: pa.Array) -> tuple:
            return (
                [
                    shingles.view(np.int64)
                    for shingles in similarity.shingle_sets(texts)
                ],
            )

        shingle_sets = with_arrow_columns(
            self._texts.join(members.select("node").distinct(), "node"),
            compute_shingles,
            "shingles array<long>",
        )
        shingles = shingle_sets.select("node", explode("shingles").alias("shingle"))
        doc_frequencies = shingles.groupBy("shingle").agg(
            count("*").alias("holders"), F.min("node").alias("node")
        )
        unique_counts = (
            doc_frequencies.filter("holders = 1")
            .groupBy("node")
            .count()
            .join(self._sketches, "node")
        )
        isolated_nodes = unique_counts.filter(
            100 * col("count") > (100 - similarity.percent) * col("n_shingles")
        )
        return members.join(isolated_nodes, "node", "left_semi")

    def _search_tiles(self, members: DataFrame) -> DataFrame:
        """Number each group's blocks, outer first, and compare each outer block with itself and all later blocks."""
        num_outer = col("outer")
        num_inner = col("inner")
        is_inside = col("is_inside")
        node_hash = xxhash64("node")
        block = (
            when(is_inside, num_outer + pmod(node_hash, num_inner))
            .otherwise(pmod(node_hash, num_outer))
            .alias("block")
        )
        paired_block = explode(
            sequence(
                lit(0), when(is_inside, num_outer).otherwise(num_outer + num_inner) - 1
            )
        ).alias("met")
        assignments = members.join(self._sketches, "node").join(self._texts, "node")
        assignments = assignments.select(
            "group", block, paired_block, "node", "component", "sketch", "text"
        )
        tiles = assignments.withColumns(
            {"low": least("block", "met"), "high": greatest("block", "met")}
        )
        similarity = self._similarity
        by_tile = tiles.groupBy("group", "low", "high")
        return by_tile.applyInArrow(
            lambda tile: _find_edges_in_tile(similarity, tile), "node long, other long"
        )


def _find_edges_in_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Find edges between a tile's two blocks, or within its single block. Always returns fewer edges than nodes."""
    nodes, components, blocks, paired_blocks = (
        tile[name].to_numpy().copy() for name in ("node", "component", "block", "met")
    )
    sketches = (
        tile["sketch"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    right_indices = np.flatnonzero(blocks >= paired_blocks)
    max_distance = similarity.max_distance
    right_sketches, shingle_sets, edges = sketches[right_indices], None, []
    for left in np.flatnonzero(blocks <= paired_blocks):
        distances = hamming_distances(sketches[left], right_sketches)
        sketch_matches = np.flatnonzero(
            (distances <= max_distance)
            & ((right_indices > left) | (blocks[left] < paired_blocks[left]))
        )
        candidates = right_indices[
            sketch_matches[np.argsort(distances[sketch_matches])]
        ]
        while len(candidates := candidates[components[candidates] != components[left]]):
            shingle_sets = shingle_sets or similarity.shingle_sets(
                tile["text"].combine_chunks()
            )
            batch, candidates = np.split(candidates, [_CANDIDATES_PER_BATCH])
            for right in batch[
                similarity.are_linked(
                    shingle_sets[left], [shingle_sets[index] for index in batch]
                )
            ]:
                if components[right] != components[left]:
                    components[components == components[right]] = components[left]
                    edges.append((nodes[left], nodes[right]))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "other"]
    )
