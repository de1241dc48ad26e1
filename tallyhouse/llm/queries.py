"""Jobs that run each corpus operator on a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    language_id,
    main_text,
    near_duplicates,
    packing,
    pii,
    quality,
    repeated_spans,
    sharding,
    warc,
)
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.pii_spans import BASE_KINDS
from tallyhouse.llm.similarity import SimilarityConfig
from tallyhouse.sources.scratch import new_scratch_path


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and flag outliers by language and source."""
    scored = quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark matches and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and colocating exact duplicates.

    `law` names the balancing metric. Byte-balanced sharding does not guarantee stable assignments
    when a shard is added, so `grown_shard` is null.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, sharding.link_exact_duplicates(docs), n_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, capacity=1024, end_id=2, with_ids=False)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = language_id.fit_language_filter(docs.filter(~held_out))
    predictions = language_id.predict_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable, and read back the record metadata.

    Files are written to `out_dir`, or to scratch space by default.
    """
    archive_dir = out_dir or new_scratch_path(spark)
    solid_archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{archive_dir}/solid"
    )
    if (
        corrupt_archive := warc.normalise_archives(
            solid_archives, f"{archive_dir}/indexed"
        )
        .dropna()
        .first()
    ):
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.damage}")
    records = warc.read_records(
        warc.read_index(spark, f"{archive_dir}/indexed"), with_payload=False
    )
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% four-word shingle similarity and flag documents to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    similarity = SimilarityConfig(shingle_words=4, min_percent=80)
    return near_duplicates.find_near_duplicates(docs, similarity).drop("doc_key")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return repeated_spans.remove_repeated_spans(docs, window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its character count."""
    extracted = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the base-rule spans."""
    detections = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


JOBS = (
    page_main_text,
    archived_pages,
    language_predictions,
    quality_outliers,
    near_duplicate_groups,
    repeated_span_removal,
    benchmark_contamination,
    personal_data_spans,
    packed_sequences,
    balanced_shards,
)
