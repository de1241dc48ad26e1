"""Per-row text statistics, computed using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import let, one_based_range

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text.

    n_words          words delimited by ASCII whitespace
    word_chars       code points in those words
    n_symbols        characters matching `SYMBOL`
    n_dup_lines      non-blank lines that duplicate an earlier line
    n_repeat_words   words in repeated five-word windows, including the first occurrence
    n_capitals       upper-case letters
    n_short_words    words of up to three characters, which in prose are mostly function words
    """

    def build_counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_short_words": F.size(F.filter(words, lambda word: F.length(word) <= 3)),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in fields.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), build_counts)


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    starts = one_based_range(F.size(words) - (REPEAT_WINDOW - 1))

    def get_window(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_window(start)).alias("words"), start.alias("start")
        )

    # Distinct hashes imply distinct windows, so most texts can skip the exact sort.
    may_repeat = (
        _count_duplicates(
            F.transform(starts, lambda start: F.xxhash64(get_window(start)))
        )
        > 0
    )
    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window_struct)), _repeated_window_starts
    )
    return F.when(may_repeat, let(repeated_starts, _count_covered_words)).otherwise(0)


def _repeated_window_starts(windows: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        previous = F.get(windows, index - 1)
        following = F.get(windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return F.sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted `starts`, counting overlaps only once."""
    word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
