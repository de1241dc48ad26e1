"""Document quality filtering with base rules and outlier detection per language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import doc_key, text_or_empty, exclude_documents, workspace
from tallyhouse.llm.covariance import chi_square_quantile, fit_mcd, with_distance
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# (numerator, denominator, resolution) for each ratio. The resolution is the smallest meaningful
# difference after the arcsine square root transform.
RATIO_FEATURES = {
    "symbols": ("n_symbols", "word_chars", 0.04),
    "capitals": ("n_capitals", "word_chars", 0.05),
    "short_words": ("n_short_words", "n_words", 0.06),
    "duplicate_lines": ("n_dup_lines", "n_words", 0.06),
    "repeats": ("n_repeat_words", "n_words", 0.15),
}
LOG_WORD_LENGTH_RESOLUTION = 0.08
# Word count at which a document's statistics have twice the variance of a long document's.
_NOISY_WORDS = 25


def assess_quality(
    docs: DataFrame,
    support: float = 0.7,
    false_rejection_rate: float = 1e-5,
    min_cohort: int = 30,
    max_steps: int = 10,
) -> DataFrame:
    """Score each row of `docs` (doc_id, text, lang, source) using only built-in Spark functions.

    Returns doc_key, doc_id, the counts from `text_statistics`, and:

    base_failed   true if there are fewer than 10 words, or over 20% are in repeated windows
    distance      squared Mahalanobis distance of the transformed statistics from the cohort's
                  minimum covariance determinant (MCD) estimate; null if there is no estimate
    kept          true if the document passes the base rules and is within the outlier threshold
                  for `false_rejection_rate`, which is relaxed for short, noisier texts

    A cohort is the set of documents with the same language and source that pass the base rules.
    The estimate tolerates an outlier fraction of up to 1 - `support`. A source with fewer than
    `min_cohort` documents falls back to the language-level cohort. If that is also too small,
    only the base rules apply.

    Null or empty text has no words and fails. A null lang or source is treated as a regular value.
    Each input row produces one output row, even for duplicate or null ids. Other columns are ignored.
    """
    if not 0.5 <= support < 1:
        raise ValueError(f"support must be at least 0.5 and below 1, not {support!r}")
    features = _build_features()
    with workspace(docs.sparkSession) as scratch:
        stats = scratch.stage(_compute_quality_stats(docs))
        doc_features = stats.withColumns(features)
        cohorts = F.array(
            _cohort_key(whole_language=False), _cohort_key(whole_language=True)
        )
        cohort_members = doc_features.filter(~F.col("base_failed")).select(
            F.explode(cohorts).alias("cohort"), *features
        )
        cohort_sizes = cohort_members.groupBy("cohort").agg(
            F.count("*").alias("cohort_size")
        )
        eligible_cohorts = broadcast_if_small(
            scratch.stage(cohort_sizes.filter(F.col("cohort_size") >= min_cohort)), 64
        )
        training_data = lookup(cohort_members, eligible_cohorts, "cohort", "semi")
        models = fit_mcd(training_data, list(features), support, max_steps, scratch)

        with_cohort_size = lookup(
            doc_features, eligible_cohorts, {"cohort": cohorts[0]}
        )
        cohort = F.when(F.col("cohort_size").isNull(), cohorts[1]).otherwise(cohorts[0])
        scored = with_distance(
            with_cohort_size.withColumn("cohort", cohort), models, list(features)
        )
        threshold = chi_square_quantile(1 - false_rejection_rate, len(features))
        length_weight = F.col("n_words") / (F.col("n_words") + _NOISY_WORDS)
        is_inlier = F.coalesce(
            F.col("distance") * length_weight <= threshold, F.lit(True)
        )
        return stage(
            scored.select(
                "doc_key.doc_id",
                *stats.drop("lang", "source").columns,
                (~F.col("base_failed") & is_inlier).alias("kept"),
                "distance",
            )
        )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows of `docs` that pass `assess_quality`, preserving all columns."""
    return exclude_documents(
        docs, assess_quality(docs, **settings).filter(~F.col("kept"))
    )


def _compute_quality_stats(docs: DataFrame) -> DataFrame:
    stats = docs.select(
        doc_key(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _build_features() -> dict[str, Column]:
    """Transform the statistics into approximately normal features, scaled by their resolution."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    features = {
        name: F.asin(F.sqrt(ratio(numerator, denominator))) / resolution
        for name, (numerator, denominator, resolution) in RATIO_FEATURES.items()
    }
    word_length = F.log1p(ratio("word_chars", "n_words")) / LOG_WORD_LENGTH_RESOLUTION
    return features | {"word_length": word_length}


def _cohort_key(whole_language: bool) -> Column:
    source = F.lit(None).cast("string") if whole_language else F.col("source")
    return F.struct(
        "lang", source.alias("source"), F.lit(whole_language).alias("whole_language")
    )
