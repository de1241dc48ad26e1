"""End-to-end tests that each pipeline stage is applied and clean documents are preserved."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.tokens import default_tokenizer_path
from tallyhouse.sources.scratch import stage
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    write_input_tables,
    table,
)
from tests.support import bag


def test_each_stage_filters_or_redacts_expected_documents(spark, tmp_path):
    question = generate_text("question", 20)
    texts = {doc_id: generate_text(doc_id) for doc_id in range(50)} | {
        50: generate_text(50).replace(" ", "$$$ "),
        51: generate_text(51),
        52: replace_random_words(generate_text(51), 1),
        53: f"{generate_text(53)} {question}",
        # The email address is synthetic test data.
        54: f"{generate_text(54)} Mail ash@post.example now.",
    }
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in texts.items()
    ] + make_edge_case_documents()
    data_dir = write_input_tables(
        spark, tmp_path, benchmark=table(spark, [(1, question)], BENCHMARK_SCHEMA)
    )
    input_df = docs_df = documents(spark, rows)
    removed_ids = {}

    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stage(stage_fn(spark, docs_df, data_dir))
        removed_ids[stage_name] = sorted(
            row[0]
            for row in (bag(previous_df, "doc_id") - bag(docs_df, "doc_id")).elements()
        )
    packed_df = corpus_pipeline.pack(spark, docs_df, data_dir)

    assert removed_ids == {
        "quality_rules": [50, 9002, 9003, 9004, 9007, 9008],
        "near_dedup": [52, 9001],
        "decontamination": [53],
        "pii": [],
    }
    assert [row[0] for row in bag(docs_df, *input_df.columns) - bag(input_df)] == [54]
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert bag(packed_df.filter("piece = 0"), "doc_id") == bag(docs_df, "doc_id")
    token_ids = np.frombuffer(packed_df.filter("doc_id = 54").first().ids, "<u4")[
        :-1
    ].tolist()
    decoded = Tokenizer.from_file(default_tokenizer_path()).decode(token_ids)
    assert decoded == f"{generate_text(54)} Mail [EMAIL] now."


def test_empty_input_produces_no_sequences(spark, tmp_path):
    tables = {
        "documents": documents(spark, []),
        "benchmark": table(spark, [], BENCHMARK_SCHEMA),
    }
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, **tables)
    ).isEmpty()
