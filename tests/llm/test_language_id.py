"""Test language ID accuracy on held-out texts, and the Bloom filter against exact n-gram sets."""

import re

import pytest

from tallyhouse.llm.language_id import (
    FilterConfig,
    fit_language_filter,
    predict_language,
)
from tests.llm.samples import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_by_key


@pytest.fixture(scope="module")
def training():
    return [
        (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(10)
    ]


def grams(text):
    normalized = re.sub(r"[\W\d_]", " ", f" {text.lower()} ")
    ngrams = (
        normalized[i : i + n] for n in (2, 4) for i in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip()]


def test_predicts_held_out_texts_and_handles_edge_cases(spark, training):
    model = fit_language_filter(documents(spark, training + make_edge_case_documents()))
    held_out = [
        (n, generate_text(-n, 6, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 20, 1)
    ]
    held_out += [
        (100, "123 ?!", "und"),
        (101, f"{generate_text(0, 9000)} {generate_text(0, 20_000, 'ru')}", "ru"),
    ]

    predictions_df = predict_language(
        documents(spark, [row[:2] for row in held_out]), model
    )
    edge_case_rows = bag(
        predict_language(documents(spark, make_edge_case_documents()), model)
    )

    assert collect_by_key(predictions_df, "doc_id", "lang_pred") == {
        n: lang for n, _, lang in held_out
    }
    assert edge_case_rows.total() == len(make_edge_case_documents()) and all(
        0 <= row[2] <= 1 for row in edge_case_rows
    )
    assert {row for row in edge_case_rows if row[1] == "und"} == {
        (n, "und", 0) for n in (9002, 9003, 9004)
    }


def test_score_corrects_for_false_positives_in_undersized_bloom_filter(spark, training):
    english_rows = [row for row in training if row[2] == "en"]
    model = fit_language_filter(
        documents(spark, english_rows), FilterConfig(slot_bits=11, probes=2)
    )
    cjk_text = "".join(chr(0x4E00 + n * 7919 % 20_000) for n in range(6000))
    text = generate_text("new", 1000) + cjk_text
    training_ngrams = {ngram for row in english_rows for ngram in grams(row[1])}

    score = predict_language(documents(spark, [(1, text)]), model).first().score

    assert model.false_positive_rates[0] > 0.3
    assert score == pytest.approx(
        sum(g in training_ngrams for g in grams(text)) / len(grams(text)), abs=0.02
    )


def test_supports_more_than_eight_languages_and_breaks_ties_by_name(spark):
    rows = [(n, chr(0x3B1 + n) * 30, f"l{n:02}") for n in range(12)]
    model = fit_language_filter(documents(spark, [*rows, (12, rows[0][1], "twin")]))
    predictions_df = predict_language(documents(spark, rows), model)
    assert collect_by_key(predictions_df, "doc_id", "lang_pred") == {
        n: lang for n, _, lang in rows
    }


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words")])
    assert bag(predict_language(docs_df, fit_language_filter(docs_df))) == {
        (1, "und", 0): 1
    }
