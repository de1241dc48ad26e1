"""Tests for bin completion against exhaustive search and for lossless sequence packing."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from tallyhouse.llm.packing import assemble_sequences, pack_documents
from tallyhouse.llm.tokens import default_tokenizer_path, load_encoder
from tests.llm.samples import documents, make_edge_case_documents, generate_text


def compute_min_bins(sizes, capacity):
    """Return the optimal bin count by minimising (bins used, last bin load) for every subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(sizes)
            if subset >> n & 1
        ]
        best.append(
            min(
                (n, used + s) if used + s <= capacity else (n + 1, s)
                for n, used, s in transitions
            )
        )
    return best[-1][0]


def load_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_small_instances_are_packed_optimally():
    rng, n_improved = random.Random(4), 0
    for _ in range(400):
        sizes = [
            rng.randint(*rng.choice([(18, 45), (18, 45), (1, 100)])) for _ in range(10)
        ]

        bins = pack_bins(sizes, 100)

        assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert lower_bound(sizes, 100) <= len(bins) == compute_min_bins(sizes, 100)
        n_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert n_improved


def test_falls_back_to_best_fit_at_step_limit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert pack_bins(sizes, 10, max_steps=1) == best_fit_decreasing(sizes, 10)
    assert (len(best_fit_decreasing(sizes, 10)), len(pack_bins(sizes, 10))) == (3, 2)
    assert len(pack_bins(sizes * 500, 10)) == 1000
    assert pack_bins([], 10) == []


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rng = random.Random(5)
    encode = load_encoder(path)
    reference_encode = load_reference_encoder(path)
    symbols = [
        *"ab 1\n\t'.É  \x85\x1c\x00中😀",
        "'s",
        "'ll",
        "'S",
        "  ",
        "<|endoftext|>",
    ]
    for text in [
        "",
        " " * 1_100_000,
        *("".join(rng.choices(symbols, k=40)) for _ in range(500)),
    ]:
        assert encode(text).tolist() == reference_encode(text)


def test_sequences_contain_each_document_exactly_once(spark):
    capacity = 64
    encode = load_reference_encoder(default_tokenizer_path())
    rows = [
        (n, generate_text(n, n + 1)) for n in range(60)
    ] + make_edge_case_documents()
    rows += [(100 + n, " a" * n) for n in (62, 63, 64, 127)]
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*encode(text or ""), 2]
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for chunk, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected[
                doc_id, chunk, start, np.array(ids[start:end], "<u4").tobytes()
            ] += 1

    packed_df = pack_documents(documents(spark, rows), capacity, pool_pieces=40)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    actual = Counter()
    for chunk in packed_df.collect():
        ids = sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
        actual[chunk.doc_id, chunk.piece, chunk.start, bytes(ids)] += 1
    lengths = [len(row.ids) // 4 for row in sequences.values()]
    assert actual == expected
    assert max(lengths) == capacity and len(lengths) <= sum(lengths) / capacity + 6
