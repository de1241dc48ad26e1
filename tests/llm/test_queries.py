"""Tests for corpus queries on stored tables: schemas, reference SQL, accuracy and empty input."""

import pytest

from tallyhouse.catalog import expected_sql
from tallyhouse.llm import queries
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    PAGES_SCHEMA,
    write_input_tables,
    table,
)
from tests.support import (
    bag,
    collect_by_key,
    compute_expected_result,
    run_duckdb_query,
    run_cases_concurrently,
)

EXPECTED_SCHEMAS = {
    queries.quality_outliers: """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,
        n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean,
        distance double""",
    queries.benchmark_contamination: """doc_id bigint, n_words bigint, n_hit bigint, n_items bigint,
        items_sha256 string, contaminated boolean""",
    queries.packed_sequences: """doc_id bigint, piece int, start bigint, length bigint,
        ids_crc32 bigint, sequence_id bigint, offset bigint""",
    queries.balanced_shards: """doc_id bigint, size bigint, text_crc32 bigint, law string,
        shard int, slot bigint, grown_shard int""",
    queries.page_main_text: "page_id bigint, url string, text string, n_chars bigint",
    queries.language_predictions: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.archived_pages: """page_id bigint, payload_bytes bigint, payload_digest string,
        record_type string, refers_to bigint""",
    queries.near_duplicate_groups: """doc_id bigint, n_shingles bigint, component_id bigint,
        kept boolean""",
    queries.personal_data_spans: """doc_id bigint, n_email bigint, n_ip bigint, n_card bigint,
        n_phone bigint, base_sha256 string, spans string""",
    queries.repeated_span_removal: """doc_id bigint, n_bytes bigint, n_removed bigint,
        n_spans bigint, kept_sha256 string""",
}


@pytest.fixture(scope="module")
def runs(spark, sample_dir, tmp_path_factory, request):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "pages": PAGES_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }
    empty_tables = {name: table(spark, [], schema) for name, schema in schemas.items()}
    data_dirs = {
        "sample": sample_dir,
        "empty": write_input_tables(
            spark, tmp_path_factory.mktemp("none"), **empty_tables
        ),
    }

    def run_query(job, tables):
        result_df = job(spark, data_dirs[tables])
        assert ", ".join(map(" ".join, result_df.dtypes)) == " ".join(
            EXPECTED_SCHEMAS[job].split()
        )
        return result_df.toArrow()

    yield from run_cases_concurrently(request, run_query, "job", "tables")


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_output_keys_match_input_keys(runs, sample_dir, job, tables):
    result = runs[job, tables].result()
    key = result.column_names[0]
    input_keys = run_duckdb_query(
        sample_dir, f"SELECT {key} FROM {'pages' if key == 'page_id' else 'documents'}"
    )
    assert set(bag(result, key)) == (
        set(bag(input_keys)) if tables == "sample" else set()
    )


@pytest.mark.parametrize("tables", ["sample"])
@pytest.mark.parametrize("job", list(filter(expected_sql, EXPECTED_SCHEMAS)))
def test_query_matches_reference_sql(runs, sample_dir, job, tables):
    assert bag(runs[job, tables].result()) == bag(
        compute_expected_result(job, sample_dir)
    )


@pytest.mark.parametrize("job, tables", [(queries.quality_outliers, "sample")])
def test_outliers_match_low_quality_labels(runs, sample_dir, job, tables):
    quality_flags = collect_by_key(
        runs[job, tables].result(), "doc_id", "base_failed", "kept"
    )
    labels = collect_by_key(
        run_duckdb_query(sample_dir, "FROM labels"), "doc_id", "quality"
    )
    is_correct = [
        quality_flags[doc_id][1] == bool(label)
        for doc_id, label in labels.items()
        if not quality_flags[doc_id][0]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


@pytest.mark.parametrize("job, tables", [(queries.language_predictions, "sample")])
def test_predicts_language_of_held_out_documents(runs, sample_dir, job, tables):
    predictions = collect_by_key(
        runs[job, tables].result(), "doc_id", "held_out", "lang_pred"
    )
    languages = collect_by_key(
        run_duckdb_query(sample_dir, "FROM documents"), "doc_id", "lang"
    )
    is_correct = [
        lang == languages[doc_id]
        for doc_id, (held_out, lang) in predictions.items()
        if held_out
    ]
    assert 0.2 < len(is_correct) / len(languages) < 0.3 and sum(
        is_correct
    ) > 0.98 * len(is_correct)
