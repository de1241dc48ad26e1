"""Tests for sketch accuracy and for near-duplicate clustering against an all-pairs reference."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.llm.similarity_sketch import min_sketch_matches, shingles, sketch
from tallyhouse.session import BROADCAST_BYTES
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag


def compute_expected_clusters(rows, shingle_words):
    shingle_sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * (
            len(left) + len(right) - len(left & right)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for row, shingle_set, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_row[0]
            for other_row, other_label in zip(rows, labels)
            if other_label == label and other_row[0] is not None
        ]
        yield row[0], len(shingle_set), min(member_ids, default=None), row[0] == min(
            member_ids, default=None
        )


def make_corpus():
    base_text = generate_text("family", 150)
    edit_chain = [generate_text("chain", 150)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    words = generate_text("edge", 103).split()
    texts = [
        *(replace_random_words(base_text, 1 + n % 6, n) for n in range(60)),
        *edit_chain[::2],
        *edit_chain[1::2],
        *[generate_text("copied")] * 20,
        *(
            f"{generate_text(n, n)} {generate_text('shared passage', 100)}"
            for n in range(70)
        ),
        *(" ".join(words[:count]) for count in (103, 83, 66)),
        "Two Words",
        "two\twords",
        "Été",
        "été",
        "",
    ]
    return [*enumerate(texts), *make_edge_case_documents(), (None, base_text)]


@pytest.mark.parametrize(
    "similarity, broadcast_bytes",
    [
        (SimilarityConfig(shingle_words=4), 1 << 20),
        (SimilarityConfig(block_nodes=2), -1),
    ],
)
def test_clusters_match_all_pairs_reference(
    spark, configure, similarity, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    rows = make_corpus()
    result_df = find_near_duplicates(documents(spark, rows), similarity)
    assert bag(result_df.drop("doc_key")) == Counter(
        compute_expected_clusters(rows, similarity.shingle_words)
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketch_match_rate_estimates_jaccard_similarity(size):
    match_counts = []
    for trial in range(100):
        elements = [f"{trial} {n}".encode() for n in range(size)]
        full_sketch, subset_sketch = sketch(elements, 240), sketch(
            elements[size // 5 :], 240
        )
        match_counts.append(sum(a == b for a, b in zip(full_sketch, subset_sketch)))

    assert np.mean(match_counts) / 240 == pytest.approx(0.8, abs=0.01)
    assert np.std(match_counts) <= 1.2 * (240 * 0.8 * 0.2) ** 0.5
    assert min(match_counts) >= min_sketch_matches(240, 0.8, 1e-8) > 140


def test_single_shingle_produces_dense_sketch():
    assert len(set(sketch(shingles(b"word", 5), 240))) > 100
