"""Film search: unstemmed search tokens and a stemmed full-text index."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import extract_search_terms, split_words
from tallyhouse.operators.changes import update_from
from tallyhouse.operators.lookup import inline_if_small, lookup
from tallyhouse.operators.stemming import with_stems
from tallyhouse.plans.loading import rewrite_matching_files
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import (
    Append,
    Changes,
    Replace,
    Warehouse,
    open_warehouse,
)

FULLTEXT_TABLE = "film_fulltext"

# Words too common to be useful as search tokens.
SEARCH_STOP_WORDS = "a an and at by for in of on the to with".split()
# The Snowball English stop words. They count towards word positions but produce no lexeme.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
    she her hers herself it its itself they them their theirs themselves what which who whom this
    that these those am is are was were be been being have has had having do does did doing a an
    the and but if or because as until while of at by for with about against between into through
    during before after above below to from up down in out on off over under again further then
    once here there when where why how all any both each few more most other some such no nor not
    only own same so than too very s t can will just don should now
""".split()


def _search_text() -> Column:
    return F.concat_ws(" ", "title", "description")


def with_tokens(films: DataFrame) -> DataFrame:
    """Set `tokens` to the search terms extracted from the title and description."""
    return films.withColumn(
        "tokens", extract_search_terms(_search_text(), SEARCH_STOP_WORDS)
    )


def film_search_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each film's search tokens in `films`: distinct, lower-cased, sorted and unstemmed."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    warehouse.publish({"films": Replace(with_tokens(warehouse.read_whole("films")))})
    return warehouse.read("films").select(
        "film_id", "tokens", F.size("tokens").alias("token_count")
    )


def _hash_film_texts(films: DataFrame) -> DataFrame:
    return films.select(
        "film_id",
        F.xxhash64(_search_text()).alias("text_hash"),
        _search_text().alias("text"),
    )


def _occurrences(texts: DataFrame) -> DataFrame:
    """Return the 1-based `positions` of each `word` per text, or a null word if a text has none.

    Stop words are filtered out before exploding, as they would be heavily skewed keys.
    """
    positioned_words = F.transform(
        split_words("text"),
        lambda word, position: F.struct(
            word.alias("word"), (position + 1).alias("place")
        ),
    )
    content_words = F.filter(
        positioned_words, lambda entry: ~entry.word.isin(ENGLISH_STOP_WORDS)
    )
    return (
        texts.select("film_id", "text_hash", F.inline_outer(content_words))
        .groupBy("film_id", "text_hash", "word")
        .agg(F.collect_list("place").alias("positions"))
    )


def _build_lexicon(occurrences: DataFrame) -> DataFrame:
    """Map each distinct `word` to its `lexeme`, excluding stop words."""
    vocabulary = occurrences.select("word").filter(
        ~F.col("word").isin(ENGLISH_STOP_WORDS)
    )
    return with_stems(vocabulary.distinct(), "word", "lexeme")


def _build_index(texts: DataFrame) -> DataFrame:
    """Return the sorted `lexemes` of each text with their positions.

    Each distinct word is stemmed once, regardless of how many films contain it.
    """
    occurrences = _occurrences(texts)
    vocabulary = texts.select(
        F.explode(F.array_distinct(split_words("text"))).alias("word")
    )
    entry = F.when(F.isnotnull("lexeme"), F.struct("lexeme", "positions"))
    return (
        lookup(occurrences, _build_lexicon(vocabulary), "word")
        .repartition("film_id")
        .groupBy("film_id", "text_hash", "lexeme")
        .agg(F.sort_array(F.flatten(F.collect_list("positions"))).alias("positions"))
        .groupBy("film_id", "text_hash")
        .agg(F.sort_array(F.collect_list(entry)).alias("lexemes"))
    )


def _search_raw_texts(texts: DataFrame, query_lexemes: list[str]) -> DataFrame:
    """Return `film_id` and `hits` for the texts that contain every query lexeme.

    Words can be pre-filtered by their first letter because stemming preserves it.
    """
    initials = sorted({lexeme[0] for lexeme in query_lexemes})
    candidate_words = F.filter(
        split_words("text"), lambda word: F.left(word, F.lit(1)).isin(initials)
    )
    occurrences = texts.select("film_id", F.explode(candidate_words).alias("word"))
    word_forms = inline_if_small(
        stage(_build_lexicon(occurrences)).filter(F.col("lexeme").isin(query_lexemes))
    )
    return (
        lookup(occurrences, word_forms, "word", "inner")
        .groupBy("film_id")
        .agg(
            F.count("*").cast("int").alias("hits"),
            F.collect_set("lexeme").alias("found"),
        )
        .filter(F.size("found") == len(query_lexemes))
        .drop("found")
    )


def _search_index(index: DataFrame, query_lexemes: list[str]) -> DataFrame:
    matches = F.filter("lexemes", lambda entry: entry.lexeme.isin(query_lexemes))
    hits = F.size(F.flatten(matches["positions"])).alias("hits")
    return index.filter(F.size(matches) == len(query_lexemes)).select(
        "film_id", "text_hash", hits
    )


def film_fulltext_lexemes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh `film_fulltext`, the index of each film's stemmed words and their positions.

    Only new films and films whose text changed are indexed; deleted films are removed. Once the
    table exists, jobs that insert films append to it in the same commit. `fulltext` formats the
    lexemes as text, e.g. "'harbor':2,9 'misti':1".
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    texts = _hash_film_texts(warehouse.read("films"))
    if warehouse.holds(FULLTEXT_TABLE):
        existing_index = warehouse.read(FULLTEXT_TABLE)
        join_keys = ["film_id", "text_hash"]
        new_index = _build_index(texts.join(existing_index, join_keys, "anti"))
        new_index = new_index.unionByName(existing_index.join(texts, join_keys, "semi"))
    else:
        new_index = _build_index(texts)
    warehouse.publish({FULLTEXT_TABLE: Replace(new_index)})

    def format_lexeme(entry: Column) -> Column:
        positions = F.array_join(entry.positions.cast("array<string>"), ",")
        return F.concat(F.lit("'"), entry.lexeme, F.lit("':"), positions)

    fulltext = F.array_join(F.transform("lexemes", format_lexeme), " ")
    return warehouse.read(FULLTEXT_TABLE).select(
        "film_id", "lexemes", fulltext.alias("fulltext")
    )


def film_text_search(
    spark: SparkSession, data_dir: str, query: str = "mending the harbors"
) -> DataFrame:
    """Return the films whose title and description contain every word of `query`, matched by stem.

    Stop words are ignored, and results are sorted by `hits` descending. The full-text index is
    used where it is up to date; films with a missing or stale entry fall back to a raw text scan.
    """
    warehouse = Warehouse(spark, data_dir)
    films = warehouse.read("films")
    query_words = create_literal_df(spark, [(query,)], "text string").select(
        F.explode(split_words("text"))
    )
    query_lexemes = sorted(
        {row.lexeme for row in _build_lexicon(query_words.toDF("word")).collect()}
    )
    if not query_lexemes:
        raise ValueError(f"query {query!r} holds no word to search for")
    texts = _hash_film_texts(films)
    join_keys = ["film_id", "text_hash"]
    if warehouse.holds(FULLTEXT_TABLE):
        index = warehouse.read(FULLTEXT_TABLE)
        index_hits = (
            _search_index(index, query_lexemes)
            .join(texts, join_keys, "semi")
            .drop("text_hash")
        )
        unindexed_keys = stage(texts.select(join_keys).join(index, join_keys, "anti"))
        hits = index_hits.union(
            _search_raw_texts(
                texts.join(unindexed_keys, join_keys, "semi"), query_lexemes
            )
        )
    else:
        hits = _search_raw_texts(texts, query_lexemes)
    return (
        films.select("film_id", "title")
        .join(hits, "film_id")
        .orderBy(F.desc("hits"), "film_id")
    )


def build_film_inserts(warehouse: Warehouse, new_films: DataFrame) -> Changes:
    """Build the changes that insert films, maintaining the search tokens and index if present."""
    has_tokens = "tokens" in warehouse.read("films").columns
    changes = {"films": Append(with_tokens(new_films) if has_tokens else new_films)}
    if warehouse.holds(FULLTEXT_TABLE):
        changes[FULLTEXT_TABLE] = Append(_build_index(_hash_film_texts(new_films)))
    return changes


def build_film_text_updates(warehouse: Warehouse, text_updates: DataFrame) -> Changes:
    """Build the changes that update film titles and descriptions, plus any search tokens and index."""

    def update_films(films: DataFrame) -> DataFrame:
        updated = update_from(films, text_updates, "film_id").table
        return with_tokens(updated) if "tokens" in films.columns else updated

    def reindex(index: DataFrame) -> DataFrame:
        return update_from(
            index, _build_index(_hash_film_texts(text_updates)), "film_id"
        ).table

    ids = text_updates.select("film_id")
    index_changes = (
        rewrite_matching_files(warehouse, FULLTEXT_TABLE, ids, reindex)
        if warehouse.holds(FULLTEXT_TABLE)
        else {}
    )
    return {
        **rewrite_matching_files(warehouse, "films", ids, update_films),
        **index_changes,
    }
