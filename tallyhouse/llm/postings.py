"""A positional inverted index in Parquet, with phrase and proximity search implemented as joins.

The index is partitioned by document, so building it needs no shuffle and frequent terms add no
skew. Searches start from each query's rarest term, so the long posting lists of frequent terms
are only read for the remaining candidate documents.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.llm.corpus import doc_key, text_or_empty, workspace
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(TERM), 0)


def build_index_entries(docs: DataFrame) -> DataFrame:
    """Build the index rows for `docs` (doc_id, text). The result should be written only once.

    Each posting has a term, a doc_no and a 1-based position. Each row of `docs` also gets a
    header row at position 0, with a null term, that stores its doc_key and n_words.
    """
    header_term = F.array(F.lit(None).cast("string"))
    tokenized = docs.select(
        doc_key(),
        F.monotonically_increasing_id().alias("doc_no"),
        extract_terms(text_or_empty()).alias("terms"),
    )
    # Compute n_words before exploding so that postings don't each carry the full terms array.
    entries = tokenized.withColumn("n_words", F.size("terms").cast("bigint")).select(
        "doc_key",
        "doc_no",
        "n_words",
        F.posexplode(F.concat(header_term, "terms")).alias("position", "term"),
    )
    is_header = F.col("position") == 0
    return entries.withColumns(
        {name: F.when(is_header, F.col(name)) for name in ("doc_key", "n_words")}
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A stored positional index. Queries are rows with a unique `query_id` and a `terms` array."""

    entries: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index all words in `docs`, writing to the new directory `path` or to scratch space."""
        return cls(stage(build_index_entries(docs), path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index without rereading the corpus."""
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The doc_no, doc_key and n_words of each indexed document, even if it has no words."""
        return self.entries.filter(F.col("position") == 0).select(
            "doc_no", "doc_key", "n_words"
        )

    @property
    def postings(self) -> DataFrame:
        """The term, doc_no and position of each term occurrence."""
        return self.entries.filter(F.col("term").isNotNull()).select(
            "term", "doc_no", "position"
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Return query_id, doc_no, start and length for each exact phrase match."""
        with workspace(queries.sparkSession) as scratch:
            ranked_terms = self._by_rarity(queries, scratch)
            rarest_postings = self._occurrences(
                ranked_terms.filter(F.col("rarity") <= 2)
            )
            starts = rarest_postings.withColumn(
                "start", F.col("position") - F.col("offset")
            )
            candidates = scratch.stage(
                _intersect_starts(starts, F.least("length", F.lit(2)))
            )

            remaining_terms = ranked_terms.filter(F.col("rarity") > 2).select(
                "query_id", "term", "offset"
            )
            expected = lookup(
                candidates,
                _broadcast_terms_if_small(remaining_terms),
                "query_id",
                "inner",
            ).withColumn("position", F.col("start") + F.col("offset"))
            matched = expected.join(
                self._within(candidates, remaining_terms),
                ["doc_no", "position", "term"],
            )
            confirmed = _intersect_starts(matched, F.col("length") - 2)
            return stage(confirmed.unionByName(candidates.filter(F.col("length") <= 2)))

    def proximity_matches(self, queries: DataFrame, within: int) -> DataFrame:
        """Find spans of at most `within` words that contain all distinct query terms in any order.

        Returns query_id, doc_no, start and length of the shortest matching span, if any, that
        starts at each occurrence of a query term.
        """
        require_positive("within", within)
        with workspace(queries.sparkSession) as scratch:
            ranked_terms = self._by_rarity(
                queries.withColumn("terms", F.array_distinct("terms")), scratch
            )
            anchors = scratch.stage(
                self._occurrences(ranked_terms.filter(F.col("rarity") == 1))
            )
            window_positions = F.sequence(
                F.col("position") - (within - 1), F.col("position") + (within - 1)
            )
            window_postings = anchors.select(
                "query_id",
                "doc_no",
                F.col("position").alias("anchor"),
                F.explode(window_positions).alias("position"),
            ).join(self._within(anchors, ranked_terms), ["doc_no", "position"])
            query_terms = _broadcast_terms_if_small(
                ranked_terms.select("query_id", "term", "length")
            )
            anchor_windows = (
                lookup(window_postings, query_terms, ["query_id", "term"], "inner")
                .groupBy("query_id", "doc_no", "anchor", "length")
                .agg(
                    F.sort_array(F.collect_list(F.struct("position", "term"))).alias(
                        "words"
                    )
                )
            )
            return stage(
                _find_minimal_spans(anchor_windows)
                .filter(F.col("length") <= within)
                .distinct()
            )

    def _by_rarity(self, queries: DataFrame, scratch: Scratch) -> DataFrame:
        """Return each query's terms with their offsets, ranked by ascending corpus frequency.

        Queries with an out-of-vocabulary term cannot match and are dropped.
        """
        query_terms = scratch.stage(
            queries.select(
                "query_id",
                F.size("terms").alias("length"),
                F.posexplode("terms").alias("offset", "term"),
            )
        )
        vocabulary = _broadcast_terms_if_small(query_terms.select("term").distinct())
        frequencies = (
            lookup(self.postings, vocabulary, "term", "semi").groupBy("term").count()
        )
        query_window = Window.partitionBy("query_id")
        ranked = lookup(query_terms, frequencies, "term").withColumns(
            {
                "rarity": F.row_number().over(query_window.orderBy("count", "offset")),
                "known": F.count("count").over(query_window),
            }
        )
        return scratch.stage(
            ranked.filter(F.col("known") == F.col("length")).drop("known", "count")
        )

    def _occurrences(self, query_terms: DataFrame) -> DataFrame:
        return lookup(
            self.postings, _broadcast_terms_if_small(query_terms), "term", "inner"
        )

    def _within(self, candidates: DataFrame, query_terms: DataFrame) -> DataFrame:
        """Return the postings for `query_terms` in the candidate documents."""
        documents = broadcast_if_small(candidates.select("doc_no").distinct())
        vocabulary = _broadcast_terms_if_small(query_terms.select("term").distinct())
        term_postings = lookup(self.postings, vocabulary, "term", "semi")
        return lookup(term_postings, documents, "doc_no", "semi")


def _broadcast_terms_if_small(query_terms: DataFrame) -> DataFrame:
    return broadcast_if_small(query_terms, F.octet_length("term"))


def _intersect_starts(starts: DataFrame, required_count: Column) -> DataFrame:
    """Return the phrase start positions matched by exactly `required_count` terms."""
    match_counts = starts.groupBy("query_id", "doc_no", "start", "length").count()
    return match_counts.filter(F.col("count") == required_count).drop("count")


def _find_minimal_spans(anchor_windows: DataFrame) -> DataFrame:
    """Find the shortest span covering all query terms that starts at each entry in `words`."""
    words = F.col("words")
    suffixes = F.transform(words, lambda _, i: F.slice(words, i + 1, F.size(words)))
    suffix = F.col("tail")
    distinct_terms = F.array_distinct(suffix["term"])
    end = F.element_at(
        suffix["position"],
        F.array_position(suffix["term"], F.element_at(distinct_terms, -1)).cast("int"),
    )
    start = suffix[0]["position"]
    return (
        anchor_windows.withColumn("tail", F.explode(suffixes))
        .filter(F.size(distinct_terms) == F.col("length"))
        .select(
            "query_id",
            "doc_no",
            start.alias("start"),
            (end - start + 1).alias("length"),
        )
    )
