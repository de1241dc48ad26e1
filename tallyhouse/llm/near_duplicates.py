"""Cluster near-duplicate documents using similarity sketches, LSH banding and exact verification.

A single bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Exact duplicates are collapsed into one node.
2. Each node is verified against the heads of its buckets, which connects most of each cluster
   with a few comparisons per node.
3. A bucket that is still hot is usually caused by a shared passage. Its nodes' shingles are
   counted, and nodes with too many unique shingles to reach the similarity threshold are pruned.
4. Buckets that still span several components are split into tiles of bounded size. A tile compares
   sketches, fetches texts only for nodes with a candidate match, and emits a spanning forest.
   Pairs inside a bucket's largest component are skipped, as they are already connected.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Rows, map_rows
from tallyhouse.llm.corpus import (
    DOC_KEY,
    doc_key,
    text_or_empty,
    exclude_documents,
    workspace,
)
from tallyhouse.llm.similarity import (
    TileMember,
    SimilarityConfig,
    screened_members,
    spanning_links,
    verified_pairs,
)
from tallyhouse.llm.similarity_sketch import hash_elements, sketch
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

_LINK_SCHEMA = "one bigint, other bigint"
_HEADS_PER_NODE = 2
_BUCKETS_SHARED_WITH_HEAD = 3
# At this many blocks or more, replicating a bucket into tiles costs more than counting its shingles.
_HOT_BUCKET_BLOCKS = 10


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group `docs` (doc_id, text) into connected components of verified near-duplicates.

    Returns doc_key, doc_id, n_shingles, component_id (the smallest doc_id in the component) and
    kept (whether doc_id equals component_id).

    A text that is null or has no words matches nothing. Each input row produces one output row, so
    duplicate rows get the same result. A null id sorts last; it is kept, with a null component_id,
    only if every id in its component is null. Other columns are ignored.
    """
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    with workspace(docs.sparkSession) as scratch:
        sketches = scratch.stage(_compute_sketches(texts, similarity))
        canonical_nodes = sketches.groupBy("digest").agg(F.min("row_no").alias("node"))
        doc_nodes = scratch.stage(
            lookup(sketches, canonical_nodes, "digest")
            .withColumn("node", F.coalesce("node", "row_no"))
            .withColumn(
                "sketch", F.when(F.col("node") == F.col("row_no"), F.col("sketch"))
            )
            .drop("digest", "row_no")
        )
        search = _LinkSearch(
            doc_nodes.filter(F.col("sketch").isNotNull()), texts, similarity, scratch
        )
        members = scratch.stage(search.shared_buckets())
        head_components = connected_components(search.links_to_heads(members))
        members = search.without_loners(
            scratch.stage(_with_component_root(members, head_components, "node"))
        )
        tile_components = connected_components(search.links_in_tiles(members))
        clustered = scratch.stage(
            _with_component_root(
                _with_component_root(doc_nodes.drop("sketch"), head_components, "node"),
                tile_components,
                "root",
            )
        )
        component_ids = clustered.groupBy("root").agg(
            F.min("doc_key.doc_id").alias("component_id")
        )
        is_kept = (
            F.col("doc_key.doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        )
        with_component_id = lookup(clustered, component_ids, "root")
        return stage(
            with_component_id.select(
                "doc_key", "doc_key.doc_id", "n_shingles", "component_id", is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each cluster's lowest-id document with all its columns, dropping duplicate rows."""
    clusters = find_near_duplicates(docs, similarity)
    key_stats = clusters.groupBy("doc_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    excluded_keys = stage(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    unique_docs = exclude_documents(docs, excluded_keys)
    duplicate_keys = excluded_keys.filter("kept").select("doc_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = lookup(docs, duplicate_keys, {"doc_key": doc_key()}, "semi")
    return unique_docs.unionByName(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Rows) -> Rows:
        for key, text, digest in rows:
            if shingles := similarity.shingles(text):
                yield key, digest, len(shingles), sketch(
                    shingles, similarity.coordinates
                )
            else:
                yield key, None, 0, None

    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    schema = f"{DOC_KEY}, digest binary, n_shingles bigint, sketch binary"
    sketches = map_rows(with_digest, sketch_rows, schema)
    return sketches.withColumn("row_no", F.monotonically_increasing_id())


def _with_component_root(
    df: DataFrame, components: DataFrame, node_col: str
) -> DataFrame:
    """Set `root` to the component of the node in column `node_col`."""
    joined = lookup(
        df, broadcast_if_small(components.toDF("member", "found")), {"member": node_col}
    )
    return joined.withColumn("root", F.coalesce("found", node_col)).drop("found")


@dataclass(frozen=True)
class _LinkSearch:
    """Steps for finding similarity links among `nodes`, the distinct texts with their sketches."""

    nodes: DataFrame
    texts: DataFrame
    similarity: SimilarityConfig
    scratch: Scratch

    def shared_buckets(self) -> DataFrame:
        """Return node, bucket and head (the smallest node) for buckets with at least two nodes.

        A bucket's id modulo the number of bands is its band index.
        """
        band = F.col("band")
        n_bands = self.similarity.bands
        band_width = self.similarity.band_width
        band_hash = F.xxhash64(
            band, F.substring("sketch", band * band_width + 1, band_width)
        )
        bucket = (
            F.shiftrightunsigned(band_hash, 1 + n_bands.bit_length()) * n_bands + band
        )
        banded = self.nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
        )
        members = banded.select("node", bucket.alias("bucket"))
        heads = members.groupBy("bucket").agg(
            F.min("node").alias("head"), F.count("*").alias("n")
        )
        return lookup(
            members, heads.filter(F.col("n") > 1).drop("n"), "bucket", "inner"
        )

    def links_to_heads(self, members: DataFrame) -> DataFrame:
        """Return verified links from each node to the heads it shares the most buckets with."""
        rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "head")
        )
        pairs = self.scratch.stage(
            members.filter(F.col("node") != F.col("head"))
            .groupBy("node", "head")
            .count()
            .filter(F.col("count") >= _BUCKETS_SHARED_WITH_HEAD)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= _HEADS_PER_NODE)
            .select("node", "head")
        )
        node_texts = self._texts_of(
            pairs.select(F.explode(F.array("node", "head")).alias("node"))
        )
        text_pairs = lookup(
            pairs.join(node_texts, "node"),
            node_texts.toDF("head", "model"),
            "head",
            "inner",
        )
        verify = partial(verified_pairs, similarity=self.similarity)
        return map_rows(
            text_pairs.select("head", "model", "node", "text"), verify, _LINK_SCHEMA
        )

    def without_loners(self, members: DataFrame) -> DataFrame:
        """Prune nodes from hot buckets when they provably match no other node in them.

        A shingle that is unique to one node in these buckets cannot be in any intersection.
        """
        similarity = self.similarity
        hot_buckets = self.scratch.stage(
            members.groupBy("bucket")
            .agg(F.count_distinct("root").alias("crowd"))
            .filter(F.col("crowd") > _HOT_BUCKET_BLOCKS * similarity.block_nodes)
        )
        if hot_buckets.count() == 0:
            return members

        def hash_shingles(rows: Rows) -> Rows:
            return (
                (node, hash_elements(similarity.shingles(text)).view(np.int64))
                for node, text in rows
            )

        flagged_members = lookup(members, broadcast_if_small(hot_buckets), "bucket")
        node_texts = self._texts_of(
            flagged_members.dropna(subset="crowd").select("node")
        )
        isolated_nodes = self.scratch.stage(
            map_rows(node_texts, hash_shingles, "node bigint, shingles array<bigint>")
            .select("node", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.when(F.min("node") == F.max("node"), F.min("node")).alias("node"))
            .groupBy("node")
            .count()
            .join(self.nodes, "node")
            .filter(
                100 * F.col("count")
                > (100 - similarity.min_percent) * F.col("n_shingles")
            )
            .select("node", F.lit(True).alias("is_loner"))
        )
        joined = lookup(flagged_members, broadcast_if_small(isolated_nodes), "node")
        return joined.filter(F.isnull("crowd") | F.isnull("is_loner")).select(
            members.columns
        )

    def links_in_tiles(self, members: DataFrame) -> DataFrame:
        """Return verified links between the roots of nodes that share a bucket but not yet a root."""

        def partition_by_tile(df: DataFrame) -> DataFrame:
            return df.repartition("tile").sortWithinPartitions("tile", "node")

        tiled = self._dealt_into_tiles(members).select(*TileMember._fields[:-1])
        filter_candidates = partial(screened_members, similarity=self.similarity)
        candidates = self.scratch.stage(
            map_rows(
                partition_by_tile(tiled), filter_candidates, tiled.schema.toNullable()
            )
        )
        with_texts = lookup(
            candidates, self._texts_of(candidates.select("node")), "node"
        )
        find_links = partial(spanning_links, similarity=self.similarity)
        return map_rows(partition_by_tile(with_texts), find_links, _LINK_SCHEMA)

    def _dealt_into_tiles(self, members: DataFrame) -> DataFrame:
        """Replicate members of multi-component buckets into tiles (block pairs within a bucket).

        Members outside the bucket's largest component (`loose`) fill the first blocks, which are
        paired with every block. Blocks of the largest component are not paired with each other.
        """
        unresolved_buckets = (
            members.groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
            .filter(F.col("roots") > 1)
        )
        member_sketches = self.scratch.stage(
            lookup(members, unresolved_buckets, "bucket", "inner")
            .select(
                "bucket",
                "node",
                "root",
                (F.col("root") != F.col("main")).alias("loose"),
            )
            .join(self.nodes.drop("doc_key"), "node")
        )
        block_capacity = self.similarity.block_shingles
        min_weight = math.ceil(block_capacity / self.similarity.block_nodes)
        weight = F.least(
            F.greatest("n_shingles", F.lit(min_weight)), F.lit(block_capacity)
        )
        is_loose = F.col("loose")
        n_loose = F.col("n_loose")
        n_main = F.col("n_main")
        block_counts = member_sketches.groupBy("bucket").agg(
            F.ceil(F.sum(F.when(is_loose, weight)) / block_capacity).alias("n_loose"),
            F.ceil(F.sum(F.when(~is_loose, weight)) / block_capacity).alias("n_main"),
        )
        node_hash = F.xxhash64("node")
        block = F.when(is_loose, F.pmod(node_hash, n_loose)).otherwise(
            n_loose + F.pmod(node_hash, n_main)
        )
        last_paired_block = F.when(is_loose, n_loose + n_main).otherwise(n_loose) - 1
        tile = F.array("bucket", F.least(block, "met"), F.greatest(block, "met"))
        return (
            lookup(member_sketches, block_counts, "bucket", "inner")
            .withColumn(
                "met", F.explode(F.sequence(F.lit(0).cast("bigint"), last_paired_block))
            )
            .withColumns({"tile": tile, "second": block > F.col("met")})
        )

    def _texts_of(self, node_ids: DataFrame) -> DataFrame:
        """Fetch node and text for the nodes in `node_ids` with a single scan of the corpus."""
        keys = self.nodes.select("node", "doc_key").join(
            node_ids.distinct(), "node", "semi"
        )
        node_texts = lookup(
            self.texts, broadcast_if_small(self.scratch.stage(keys)), "doc_key", "inner"
        )
        return self.scratch.stage(
            node_texts.select("node", "text").dropDuplicates(["node"])
        )
