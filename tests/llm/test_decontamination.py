"""Test the positional index and its queries against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.postings import PositionalIndex
from tallyhouse.session import BROADCAST_BYTES
from tallyhouse.sources.literals import create_literal_df
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
)
from tests.support import bag


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        bool(matched_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_contamination_matches_brute_force_scan(spark, configure, broadcast_bytes):
    configure({BROADCAST_BYTES: broadcast_bytes})
    question = generate_text("question", 25)
    words = question.split()
    items = [
        (10, question),
        (10, question),
        (9, " ".join(words[5:18])),
        (2, "Été, la la LA"),
        (3, "solitary"),
        (4, "two words"),
        (5, "unheard of words"),
        (6, None),
        (7, "?!"),
        (None, generate_text("repeated", 12)),
    ]
    texts = [
        f"{generate_text(1)} {question.upper()} {generate_text(2)} {' -- '.join(words[:10])}",
        " ".join(words[:9] + ["gap"] + words[9:18]),
        " ".join(reversed(words)),
        "Été la la la la, solitary. two words two",
        "été la la la solitaryman words two",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]

    result_df = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )

    assert bag(result_df.drop("doc_key")) == Counter(
        (row[0], *compute_expected_contamination(row[1], items)) for row in rows
    )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, [(1, "some text")]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert bag(result_df.drop("doc_key")) == {(1, 2, 0, (), False): 1}


def test_persisted_index_supports_phrase_and_proximity_queries(spark, out_dir):
    rng = random.Random(3)
    texts = [rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=60) for _ in range(8)]
    query_terms = [list(terms) for terms in ("f", "ab", "aab", "fea", "abcd", "az")]
    PositionalIndex.build(documents(spark, enumerate(map(" ".join, texts))), out_dir)
    index = PositionalIndex.open(spark, out_dir)
    queries_df = create_literal_df(
        spark, enumerate(query_terms), "query_id int, terms array<string>"
    )
    expected_phrase_matches = Counter()
    expected_proximity_matches = Counter()
    for query_id, terms in enumerate(query_terms):
        for doc_id, words in enumerate(texts):
            for start, word in enumerate(words):
                if words[start : start + len(terms)] == terms:
                    expected_phrase_matches[
                        query_id, doc_id, start + 1, len(terms)
                    ] += 1
                window_sizes = [
                    n
                    for n in range(1, 6)
                    if set(terms) <= set(words[start : start + n])
                ]
                if word in terms and window_sizes:
                    expected_proximity_matches[
                        query_id, doc_id, start + 1, window_sizes[0]
                    ] += 1

    def collect_spans(matches_df):
        joined_df = matches_df.join(index.documents, "doc_no")
        return bag(joined_df.select("query_id", "doc_key.doc_id", "start", "length"))

    assert collect_spans(index.phrase_matches(queries_df)) == expected_phrase_matches
    assert (
        collect_spans(index.proximity_matches(queries_df, within=5))
        == expected_proximity_matches
    )
