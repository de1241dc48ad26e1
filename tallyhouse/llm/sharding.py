"""Size-balanced sharding that co-locates linked documents, using balanced label propagation.

Based on Ugander and Backstrom (2013): each document proposes a move to the shard holding most of
its neighbours, and quotas per shard pair limit the moves. Uses only built-in Spark functions.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.llm.corpus import text_or_empty, workspace
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.session import get_max_rows_per_task
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import Scratch, stage

RECORD_OVERHEAD_BYTES = 8
_MIN_SLICES = 256
_TOP_GAIN = 8
# Documents above this fraction of a shard are assigned first, so smaller ones can balance the load.
_LARGE_GROUP_SHARE = 1 / 32


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each document to the smallest doc_id with the same text, as (doc_id, neighbour_id).

    Each duplicate group forms a star graph. Null text is treated as empty; null ids are skipped.
    """
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    digests = stage(docs.select("doc_id", digest)).dropna()
    canonical_ids = digests.groupBy("digest").agg(
        F.min("doc_id").alias("neighbour_id"), F.count("*").alias("n")
    )
    linked = lookup(digests, canonical_ids.filter(F.col("n") > 1), "digest", "inner")
    return linked.filter(F.col("doc_id") != F.col("neighbour_id")).select(
        "doc_id", "neighbour_id"
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, n_shards: int, max_passes: int = 10
) -> DataFrame:
    """Assign each row of `docs` (doc_id, text) a shard, cutting few `links` (two doc_id columns).

    Returns doc_id, size (UTF-8 bytes plus record overhead), text_crc32, shard, and slot, a
    contiguous zero-based index in shuffled order. Shard sizes differ from the mean by at most about
    one document. A connected component larger than a shard is split. Any other stays in one shard,
    unless such components themselves leave no shard with enough capacity for it.

    Null text counts as zero bytes. Each input row produces one output row: rows with the same id
    share its links, and null ids have none. Links to unknown ids and other columns are ignored.
    """
    require_positive("n_shards", n_shards)
    text = text_or_empty()
    with workspace(docs.sparkSession) as scratch:
        records = scratch.stage(
            docs.select(
                F.col("doc_id").cast("bigint"),
                (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
                    "size"
                ),
                F.crc32(text.cast("binary")).alias("text_crc32"),
            )
        )
        n_rows, total_bytes = records.agg(F.count("*"), F.sum("size")).first()
        n_slices = max(
            _MIN_SLICES, math.ceil(n_rows / get_max_rows_per_task(docs.sparkSession))
        )
        partitioner = _ShardPartitioner(
            n_shards, (total_bytes or 0) / n_shards, n_slices, scratch
        )
        edges = scratch.stage(_symmetrise_links(links))
        labels = partitioner.gather(
            partitioner.propagate(records, edges, max_passes), edges
        )
        assigned = partitioner.settle(records, labels)
        with_slots = partitioner.with_total_before(
            assigned, ["shard"], F.lit(1), into="slot"
        )
        return stage(with_slots.select(*records.columns, "shard", "slot"))


@dataclass(frozen=True)
class _ShardPartitioner:
    """Assigns rows to `n_shards` shards of `capacity` bytes each."""

    n_shards: int
    capacity: float
    slices: int
    scratch: Scratch

    def propagate(
        self, records: DataFrame, edges: DataFrame, max_passes: int
    ) -> DataFrame:
        """Return doc_id, size and shard of linked documents from the pass with the lowest edge cut.

        Stops after two passes without improvement, as moving a hub only helps once its neighbours
        have moved too.
        """
        linked = lookup(records, edges.select("doc_id").distinct(), "doc_id", "semi")
        labels = self.scratch.stage(
            linked.groupBy("doc_id")
            .agg(F.sum("size").alias("size"))
            .withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(self.n_shards)))
        )
        best = labels
        best_edge_cut = math.inf
        best_pass = 0
        for pass_no in range(max_passes + 1):
            proposals = self.scratch.stage(
                _propose_moves(labels, edges, follow_leaders=pass_no % 2 == 0)
            )
            shard_stats = (
                proposals.groupBy("shard")
                .sum("size", "cut")
                .fillna(0)
                .coalesce(1)
                .collect()
            )
            edge_cut = sum(row[2] for row in shard_stats)
            if edge_cut < best_edge_cut:
                self.scratch.free(best, labels)
                best = proposals
                best_edge_cut = edge_cut
                best_pass = pass_no
            if edge_cut == 0 or pass_no in (best_pass + 2, max_passes):
                break
            labels = self.scratch.stage(
                self._moved(proposals, {row[0]: row[1] for row in shard_stats})
            )
        return best.select("doc_id", "size", "shard")

    def gather(self, labels: DataFrame, edges: DataFrame) -> DataFrame:
        """Co-locate each connected component that fits in one shard.

        Returns doc_id, shard and `whole`, which is true for members of those components.
        Single-document moves cannot co-locate a component whose majority is in a full shard.
        """
        known_ids = broadcast_if_small(labels.select("doc_id"))
        links = edges.filter(F.col("doc_id") < F.col("voter"))
        for endpoint in edges.columns:
            links = lookup(links, known_ids, {"doc_id": endpoint}, "semi")
        with_roots = lookup(
            labels, broadcast_if_small(connected_components(links)), {"node": "doc_id"}
        )
        members = with_roots.withColumn("root", F.coalesce("root", "doc_id"))
        common_shard = F.when(F.min("shard") == F.max("shard"), F.min("shard"))
        components = self.scratch.stage(
            members.groupBy(F.col("root").alias("doc_id"))
            .agg(F.sum("size").alias("size"), common_shard.alias("shard"))
            .filter(F.col("size") <= self.capacity)
        )
        oversized = lookup(
            members, broadcast_if_small(components), {"doc_id": "root"}, "anti"
        )
        targets = self._packed(components, _collect_shard_sizes(oversized)).select(
            "doc_id", F.col("shard").alias("to")
        )
        assigned = lookup(members, broadcast_if_small(targets), {"doc_id": "root"})
        shard = F.coalesce("to", "shard").alias("shard")
        is_colocated = F.isnotnull("to").alias("whole")
        return self.scratch.stage(assigned.select("doc_id", shard, is_colocated))

    def _packed(self, components: DataFrame, oversized_loads: Counter) -> DataFrame:
        """Bin-pack components into shards, keeping any existing assignment that fits.

        Capacity taken up by `oversized_loads` is used only if there is none elsewhere. Large
        components, whose number per shard is bounded, are assigned first, by descending size.
        """
        large_threshold = self.capacity * _LARGE_GROUP_SHARE
        is_large = F.col("size") > large_threshold
        loads, large, shards = Counter(), [], range(self.n_shards)
        for root, size, shard in sorted(
            components.filter(is_large).collect(), key=_largest_first
        ):
            eligible_shards = [s for s in shards if loads[s] + size <= self.capacity]
            if not eligible_shards:
                shard = min(shards, key=lambda s: loads[s])
            elif shard not in eligible_shards:
                shard = min(
                    eligible_shards, key=lambda s: loads[s] + oversized_loads[s]
                )
            loads[shard] += size
            large.append((root, size, shard))
        free_bytes = F.get(
            F.lit([self.capacity - loads[shard] for shard in shards]), F.col("shard")
        )
        shard_if_fits = F.when(
            F.col("before") + F.col("size") <= free_bytes, F.col("shard")
        )
        with_offsets = self.with_total_before(
            components.filter(~is_large), ["shard"], F.col("size")
        )
        small = self.scratch.stage(
            with_offsets.select("doc_id", "size", shard_if_fits.alias("shard"))
        )
        loads += _collect_shard_sizes(small)
        if unassigned_bytes := loads.pop(None, 0):
            spare_bytes = sum(
                max(self.capacity - large_threshold - loads[s] - oversized_loads[s], 0)
                for s in shards
            )
            base_loads = (
                loads + oversized_loads if unassigned_bytes <= spare_bytes else loads
            )
            distributed = self._poured(
                small.filter(F.isnull("shard")), unassigned_bytes, base_loads
            )
            small = self.scratch.stage(distributed.unionByName(small.dropna()))
        return small.unionByName(
            create_literal_df(components.sparkSession, large, components.schema)
        )

    def _moved(self, proposals: DataFrame, loads: dict[int, int]) -> DataFrame:
        """Apply proposed moves, highest gain first, up to the quota for each shard pair.

        Moves in opposite directions cancel out and use no capacity. The rest share the target
        shard's remaining capacity.
        """
        is_move = F.col("target") != F.col("shard")
        moves = proposals.filter(is_move)
        pair_window = Window.partitionBy(
            F.least("shard", "target"), F.greatest("shard", "target")
        )
        swapped = F.least("wanted", F.sum("wanted").over(pair_window) - F.col("wanted"))
        surplus = F.col("wanted") - F.col("swapped")
        free_bytes = [
            max(self.capacity - loads.get(shard, 0), 0.0)
            for shard in range(self.n_shards)
        ]
        requested_bytes = F.sum(surplus).over(Window.partitionBy("target"))
        accept_ratio = F.least(
            F.try_divide(F.lit(free_bytes)[F.col("target")], requested_bytes), F.lit(1)
        )
        flows = moves.groupBy("shard", "target").agg(F.sum("size").alias("wanted"))
        quotas = (
            _coalesce_for_rows(flows, most_rows=self.n_shards**2)
            .withColumn("swapped", swapped)
            .select(
                "shard",
                "target",
                (F.col("swapped") + surplus * accept_ratio).alias("quota"),
            )
        )
        with_offsets = self.with_total_before(
            moves,
            ["shard", "target"],
            F.col("size"),
            priority=-F.least("gain", F.lit(_TOP_GAIN)),
        )
        shard = F.when(_midpoint() < F.col("quota"), F.col("target")).otherwise(
            F.col("shard")
        )
        updated = lookup(with_offsets, quotas, ["shard", "target"]).withColumn(
            "shard", shard
        )
        columns = ["doc_id", "size", "shard"]
        return updated.select(columns).unionByName(
            proposals.filter(~is_move).select(columns)
        )

    def settle(self, records: DataFrame, labels: DataFrame) -> DataFrame:
        """Keep linked rows in their shard up to capacity, then balance the shards with the rest.

        Co-located components have priority for a shard's capacity.
        """
        labelled = self.scratch.stage(
            lookup(records, broadcast_if_small(labels), "doc_id")
        )
        priority = F.when(F.col("whole"), 0).otherwise(1)
        with_offsets = self.with_total_before(
            labelled, ["shard"], F.col("size"), priority=priority
        )
        shard_if_fits = F.when(_midpoint() < self.capacity, F.col("shard"))
        assignments = self.scratch.stage(
            with_offsets.select(*records.columns, shard_if_fits.alias("shard"))
        )
        for size_threshold in (self.capacity * _LARGE_GROUP_SHARE, 0):
            is_pending = F.col("shard").isNull() & (F.col("size") > size_threshold)
            shard_sizes = assignments.groupBy(
                F.when(is_pending, -1).otherwise(F.col("shard"))
            ).sum("size")
            loads = dict(shard_sizes.coalesce(1).collect())
            if -1 in loads:
                distributed = self._poured(
                    assignments.filter(is_pending), loads.pop(-1), loads
                )
                assignments = self.scratch.stage(
                    distributed.unionByName(assignments.filter(~is_pending))
                )
        return assignments

    def _poured(
        self, df: DataFrame, total_bytes: int, loads: dict[int, int]
    ) -> DataFrame:
        """Split rows by cumulative size to equalise the least-loaded shards (water-filling)."""
        base_loads = [loads.get(shard, 0) for shard in range(self.n_shards)]
        target_load = min(
            (total_bytes + prefix_sum) / n
            for n, prefix_sum in enumerate(accumulate(sorted(base_loads)), 1)
        )
        bounds = list(accumulate(max(target_load - load, 0.0) for load in base_loads))[
            :-1
        ]
        crossed_bounds = F.filter(
            F.lit(bounds).cast("array<double>"), lambda bound: bound <= _midpoint()
        )
        with_offsets = self.with_total_before(df, [], F.col("size"))
        return with_offsets.withColumn("shard", F.size(crossed_bounds)).select(
            *df.columns
        )

    def with_total_before(
        self,
        df: DataFrame,
        group: Sequence[str],
        weight: Column,
        priority: Column | None = None,
        into: str = "before",
    ) -> DataFrame:
        """Add an exclusive prefix sum of `weight` per group, ordered by `priority`, then by hash.

        Each group is salted into hash slices. A window partition holds one slice of rows, or one
        total per slice, and never an entire group.
        """
        key_columns = [
            name for name in ("doc_id", "size", "text_crc32") if name in df.columns
        ]
        salt = F.pmod(F.xxhash64(*key_columns), F.lit(self.slices))
        sliced = df.withColumn(
            "slice", salt if priority is None else priority * self.slices + salt
        )
        sliced = sliced.withColumn("line", F.struct(F.lit(0), *group))
        totals = sliced.groupBy("line", "slice").agg(F.sum(weight).alias("total"))
        max_groups = (self.n_shards + 1) ** len(group) * (
            1 if priority is None else _TOP_GAIN
        )
        totals = _coalesce_for_rows(totals, most_rows=max_groups * self.slices)
        group_window = Window.partitionBy("line").orderBy("slice")
        slice_offset = F.sum("total").over(group_window) - F.col("total")
        offsets = totals.select("line", "slice", slice_offset.alias("offset"))
        slice_window = Window.partitionBy("line", "slice").orderBy(*key_columns)
        running_total = F.sum(weight).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        joined = sliced.withColumn(into, running_total - weight).join(
            offsets, ["line", "slice"]
        )
        return joined.select(*df.columns, (F.col(into) + F.col("offset")).alias(into))


def _symmetrise_links(links: DataFrame) -> DataFrame:
    edges = links.toDF("doc_id", "voter").filter(F.col("doc_id") != F.col("voter"))
    reverse_edge = F.struct(
        F.col("voter").alias("doc_id"), F.col("doc_id").alias("voter")
    )
    return edges.select(
        F.inline(F.array(F.struct("doc_id", "voter"), reverse_edge))
    ).distinct()


def _collect_shard_sizes(df: DataFrame) -> Counter:
    return Counter(dict(df.groupBy("shard").sum("size").coalesce(1).collect()))


def _largest_first(group: Row) -> tuple[int, int]:
    return -group.size, group.doc_id


def _coalesce_for_rows(df: DataFrame, most_rows: int) -> DataFrame:
    """Coalesce an aggregate to the number of partitions needed for at most `most_rows` rows."""
    return df.coalesce(math.ceil(most_rows / get_max_rows_per_task(df.sparkSession)))


def _midpoint() -> Column:
    """Return a row's midpoint offset, which decides its side when it straddles a boundary."""
    return F.col("before") + F.col("size") / 2


def _propose_moves(
    labels: DataFrame, edges: DataFrame, follow_leaders: bool
) -> DataFrame:
    """Return each document's shard, proposed `target`, move `gain` and current `cut` edge count.

    A document also votes for its own shard, and ties are broken by voter id, so two neighbours
    converge on one shard instead of swapping. With `follow_leaders` the smaller id wins, and
    documents without a smaller neighbour, such as star hubs, do not move. Otherwise the larger
    id wins, which lets a hub leave a shard that has no capacity for its neighbours.
    """
    shards = broadcast_if_small(labels.select("doc_id", "shard"))
    neighbour_votes = lookup(edges, shards, {"doc_id": "voter"}, "inner")
    self_votes = labels.withColumn("voter", F.col("doc_id"))
    vote_counts = (
        self_votes.unionByName(neighbour_votes, allowMissingColumns=True)
        .groupBy("doc_id", "shard")
        .agg(
            F.count("*").alias("votes"),
            F.min("voter").alias("voter"),
            F.max("size").alias("size"),
        )
    )
    tie_breaker = F.col("voter") if follow_leaders else F.bitwise_not("voter")
    is_current_shard = F.col("size").isNotNull()
    proposals = vote_counts.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.max(F.when(is_current_shard, F.col("shard"))).alias("shard"),
        F.min_by("shard", F.struct(-F.col("votes"), tie_breaker)).alias("target"),
        (F.max("votes") - F.max(F.when(is_current_shard, F.col("votes") - 1))).alias(
            "gain"
        ),
        F.sum(F.when(~is_current_shard, F.col("votes"))).alias("cut"),
        F.min("voter").alias("leader"),
    )
    is_pinned = F.lit(follow_leaders) & (F.col("leader") == F.col("doc_id"))
    target = F.when(is_pinned, F.col("shard")).otherwise(F.col("target"))
    return proposals.withColumn("target", target).drop("leader")
