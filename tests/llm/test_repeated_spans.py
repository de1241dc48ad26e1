"""Tests for suffix ordering and repeated span removal against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.prefix_free import parse_text, suffix_order
from tallyhouse.llm.repeated_spans import remove_repeated_spans
from tallyhouse.session import BROADCAST_BYTES
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag


def compute_expected_span_dedup(rows, window):
    seen_windows, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is not None, row[0])
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen_windows:
                duplicate_mask[start : start + window] = b"\1" * window
            seen_windows.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = doc_id, len(data), spans, deduplicated
    return Counter(results[row[:2]] for row in rows)


@pytest.mark.parametrize("trigger_bytes, modulus", [(1, 2), (2, 3), (6, 16), (3, 1)])
def test_suffix_order_from_prefix_free_parse_matches_naive_sort(trigger_bytes, modulus):
    rng = random.Random(9)
    blocks = [bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 30))) for _ in range(6)]
    texts = [
        b"a",
        b"\0" * 90,
        b"ab" * 70,
        *(b"".join(rng.choices(blocks, k=n)) for n in range(1, 40)),
    ]
    for text in texts:
        order = suffix_order(
            parse_text(text, trigger_bytes, modulus), np.arange(len(text))
        )
        assert order.tolist() == sorted(
            range(len(text)), key=lambda start: text[start:]
        )


def test_repetitive_text_has_a_small_dictionary():
    text = generate_text(1).encode() * 200
    assert sum(map(len, parse_text(text).dictionary)) < len(text) / 50


@pytest.mark.parametrize(
    "window, crowd, broadcast_bytes", [(100, 1000, 1 << 20), (100, 2, -1), (7, 3, 0)]
)
def test_span_removal_matches_brute_force_reference(
    spark, configure, window, crowd, broadcast_bytes
):
    configure({BROADCAST_BYTES: broadcast_bytes})
    shared_passage = generate_text("passage", 60, "ru")
    base_text = generate_text("plain", 60)
    texts = [
        *(
            f"{generate_text(n, n)}{shared_passage}{generate_text(-n, 5)}"
            for n in range(25)
        ),
        *(replace_random_words(base_text, 2, n) for n in range(10)),
        *(
            f"{delimiter}{generate_text('edge')[:length]}{delimiter}"
            for delimiter, length in zip("<|>", (101, 100, 99))
        ),
        *(
            f"{generate_text(n, 3)} {(f'only{n} ' * 60)[: 98 + 3 * n]}"
            for n in range(40)
        ),
        *(chr(ord("A") + n) * (99 + n) for n in range(4)),
        "abc" * 300,
        "abc" * 40 + "d" + "abc" * 50,
        generate_text("long", 30_000)[-300:],
    ]
    rows = [(100 - index, text) for index, text in enumerate(texts)]
    # With short windows, the result would depend on the order of the two texts sharing a doc_id.
    rows += [
        row for row in make_edge_case_documents() if window == 100 or row[0] != 9006
    ]

    result_df = remove_repeated_spans(documents(spark, rows), window, crowd)

    assert bag(result_df) == compute_expected_span_dedup(rows, window)


def test_span_removal_matches_reference_on_sample_corpus(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    input_rows = list(bag(docs_df, "doc_id", "text").elements())
    assert bag(remove_repeated_spans(docs_df)) == compute_expected_span_dedup(
        input_rows, 100
    )
