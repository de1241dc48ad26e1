"""Find training documents that contain benchmark text, using phrase search in a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.llm.corpus import (
    let,
    one_based_range,
    text_or_empty,
    exclude_documents,
    workspace,
)
from tallyhouse.llm.postings import PositionalIndex, build_index_entries, extract_terms
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Index `docs` (doc_id, text) in scratch space and run `measure_contamination` on the index."""
    with workspace(docs.sparkSession) as scratch:
        return measure_contamination(
            PositionalIndex(scratch.stage(build_index_entries(docs))), benchmark, window
        )


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Measure the overlap between each indexed document and `benchmark` (item_id, text).

    Every n-gram of `window` words in an item is searched as a phrase; a shorter item is searched
    whole. Returns doc_key, doc_id, n_words, n_hit (words covered by any match), item_ids (of the
    matched items, sorted as strings) and contaminated. Uses only built-in Spark functions.

    Null and empty texts have no words, in either input. Each document row produces one output row,
    even with a duplicate or null id. Duplicate items count once; an item with a null id counts
    towards n_hit but is omitted from item_ids. Other columns are ignored, and an empty benchmark
    flags no documents.
    """
    require_positive("window", window)
    with workspace(benchmark.sparkSession) as scratch:
        ngrams = F.explode(
            let(
                extract_terms(text_or_empty()),
                lambda words: _word_ngrams(words, window),
            )
        )
        item_ngrams = benchmark.select(
            F.col("item_id").cast("string"), ngrams.alias("terms")
        ).distinct()
        phrases = scratch.stage(
            item_ngrams.select("terms")
            .distinct()
            .withColumn("query_id", F.monotonically_increasing_id())
        )
        matches = index.phrase_matches(phrases)
        matched_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
        hit_counts = (
            matches.select("doc_no", F.explode(matched_positions).alias("position"))
            .groupBy("doc_no")
            .agg(F.count_distinct("position").alias("n_hit"))
        )
        query_items = lookup(item_ngrams, phrases, "terms", "inner").drop("terms")
        matched_items = (
            lookup(
                matches.select("doc_no", "query_id"), query_items, "query_id", "inner"
            )
            .groupBy("doc_no")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return stage(
            index.documents.join(
                hit_counts.join(matched_items, "doc_no"), "doc_no", "left"
            ).select(
                "doc_key",
                "doc_key.doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("item_ids", F.array().cast("array<string>")).alias(
                    "item_ids"
                ),
                F.col("n_hit").isNotNull().alias("contaminated"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window)
    return exclude_documents(docs, contamination.filter("contaminated"))


def _word_ngrams(words: Column, window: int) -> Column:
    n_ngrams = F.greatest(
        F.size(words) - (window - 1), F.least(F.size(words), F.lit(1))
    )
    return F.transform(
        one_based_range(n_ngrams), lambda start: F.slice(words, start, window)
    )
