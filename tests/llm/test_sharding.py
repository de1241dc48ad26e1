"""Tests that sharding is balanced and deterministic, with contiguous slots and a small edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from tallyhouse.llm.sharding import assign_shards, link_exact_duplicates
from tallyhouse.sources.literals import create_literal_df
from tests.llm.samples import documents, make_edge_case_documents, generate_text
from tests.support import bag, collect_by_key, rows


def assert_balanced_and_contiguous(assignments_df, n_shards):
    shards = defaultdict(list)
    for shard, slot, size in rows(assignments_df, "shard", "slot", "size"):
        shards[shard].append((slot, size))
    sizes = [size for entries in shards.values() for _, size in entries]
    assert set(shards) <= set(range(n_shards))
    for entries in (shards[shard] for shard in range(n_shards)):
        assert sorted(slot for slot, _ in entries) == list(range(len(entries)))
        assert abs(sum(size for _, size in entries) - sum(sizes) / n_shards) <= max(
            sizes
        )


def test_colocates_duplicates_up_to_shard_capacity(spark):
    texts = [generate_text("hot", 30)] * 200 + [
        generate_text(n % 20, 30) for n in range(60)
    ]
    texts += [generate_text(100 + n, 10 + n % 40) for n in range(340)]
    docs_df = documents(spark, enumerate(texts))

    assignments_df = assign_shards(docs_df, link_exact_duplicates(docs_df), 6)

    assert_balanced_and_contiguous(assignments_df, 6)
    shard_by_doc = collect_by_key(assignments_df, "doc_id", "shard")
    assert max(Counter(shard_by_doc[n] for n in range(200)).values()) > 80
    assert (
        sum(
            shard_by_doc[n] == shard_by_doc[n + 20] == shard_by_doc[n + 40]
            for n in range(200, 220)
        )
        >= 18
    )
    assert bag(
        assign_shards(docs_df.repartition(5), link_exact_duplicates(docs_df), 6)
    ) == bag(assignments_df)


def test_groups_within_shard_capacity_are_not_split_under_skew(spark):
    group_sizes = [3, 6] * 200 + [200, 150, 150, 120, 90]
    grouped_texts = [
        f"group {n:04}" for n, count in enumerate(group_sizes) for _ in range(count)
    ]
    texts = (
        grouped_texts + ["a hot text"] * 2000 + [f"alone {n:04}" for n in range(1500)]
    )
    docs_df = documents(spark, enumerate(texts))

    assignments_df = assign_shards(docs_df, link_exact_duplicates(docs_df), 24)

    assert_balanced_and_contiguous(assignments_df, 24)
    shard_by_doc = collect_by_key(assignments_df, "doc_id", "shard")
    assert len(
        {(text, shard_by_doc[n]) for n, text in enumerate(grouped_texts)}
    ) == len(group_sizes)


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(6)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    edges += [(1, None), (2, 12345)]
    docs_df = documents(spark, [(n, "text") for n in range(400)])

    assignments_df = assign_shards(
        docs_df, create_literal_df(spark, edges, "a bigint, b bigint"), 4, max_passes=6
    )

    assert_balanced_and_contiguous(assignments_df, 4)
    shard_by_doc = collect_by_key(assignments_df, "doc_id", "shard")
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges[:-2]) < 0.25 * len(
        edges
    )


def test_assigns_each_edge_case_row_exactly_once(spark):
    input_rows = make_edge_case_documents()
    docs_df = documents(spark, input_rows)

    assignments_df = assign_shards(docs_df, link_exact_duplicates(docs_df), 24)

    assert_balanced_and_contiguous(assignments_df, 24)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in input_rows]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert bag(assignments_df, "doc_id", "size", "text_crc32") == expected
