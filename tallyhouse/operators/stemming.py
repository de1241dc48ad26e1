"""The Snowball English stemmer (Porter2) as a chain of Spark expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Porter2 exceptions: irregular forms, and words that are invariant after plural removal.
IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
INVARIANT = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

# Suffix-to-replacement mappings for Porter2 steps 2, 3 and 4.
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that match only when preceded by one of these letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_SYLLABLE = ".*?[aeiouy][^aeiouy]|.*"
_BEFORE_R1 = f"^(?>gener|commun|arsen|{_SYLLABLE})"
_SHORT_END = "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])"


def with_stems(words_df: DataFrame, word_column: str, stem_column: str) -> DataFrame:
    """Add the stem of each lowercase word. Words with digits or under three letters are unchanged.

    Each step is a separate projection, since one nested expression would double in size per step.
    """
    word, stem = F.col(word_column), F.col("_stem")
    df = words_df.withColumn("_stem", F.regexp_replace(word, "(^|[aeiouy])y", "$1Y"))
    df = df.withColumns(
        {
            "_r1": F.length(F.regexp_extract(stem, _BEFORE_R1, 0)),
            "_r2": F.length(F.regexp_extract(stem, f"{_BEFORE_R1}(?:{_SYLLABLE})", 0)),
            "_singular": _strip_plural(stem),
        }
    )
    df = _strip_tense_suffix(df.withColumn("_stem", F.col("_singular")))
    df = df.withColumn("_stem", F.regexp_replace(stem, "(?<=.[^aeiouy])[yY]$", "i"))
    df = _strip_final_letter(df, STEP_2, F.col("_r1"))
    step_3_region = F.when(F.col("_suffix") == "ative", F.col("_r2")).otherwise(
        F.col("_r1")
    )
    df = _strip_final_letter(df, STEP_3, step_3_region)
    df = _strip_final_letter(df, STEP_4, F.col("_r2"))
    final_stem = F.coalesce(
        F.when(~word.rlike(r"\A\p{L}{3,}\z"), word),
        _map_lookup(word, IRREGULAR),
        F.when(F.col("_singular").isin(*INVARIANT), F.col("_singular")),
        F.translate(_without_final_letter(stem), "Y", "y"),
    )
    return df.select(*words_df.columns, final_stem.alias(stem_column))


def _map_lookup(text: Column, table: Mapping[str, str]) -> Column:
    pairs = ",".join(f"{key}:{value}" for key, value in table.items())
    return F.try_element_at(F.str_to_map(F.lit(pairs)), text)


def _strip_plural(stem: Column) -> Column:
    plural_regex = (
        "^(?:(.*ss)es|(.{2,}i)e[ds]|(.?ie)[ds]|([^aeiouy]*+[aeiouy].*[^us])s)$"
    )
    return F.regexp_replace(stem, plural_regex, "$1$2$3$4")


def _split_suffix(df: DataFrame, suffix_regex: str) -> DataFrame:
    """Split `_stem` into `_head` and the longest `_suffix`, which is the leftmost match."""
    suffix_df = df.withColumn(
        "_suffix", F.regexp_extract("_stem", f"(?:{suffix_regex})$", 0)
    )
    return suffix_df.withColumn(
        "_head", F.left("_stem", F.length("_stem") - F.length("_suffix"))
    )


def _strip_tense_suffix(df: DataFrame) -> DataFrame:
    head = F.col("_head")
    suffix = F.col("_suffix")
    r1 = F.col("_r1")
    is_short = (F.length(head) == r1) & head.rlike(f"{_SHORT_END}$")
    adjusted_head = F.when(
        head.rlike("(at|bl|iz)$") | is_short, F.concat(head, F.lit("e"))
    ).otherwise(F.regexp_replace(head, r"([bdfgmnprt])\1$", "$1"))
    new_stem = F.when(
        suffix.startswith("eed"),
        F.when(F.length(head) >= r1, F.concat(head, F.lit("ee"))),
    ).when((suffix != "") & head.rlike("[aeiouy]"), adjusted_head)
    split_df = _split_suffix(df, "eedly|eed|ingly|edly|ing|ed")
    return split_df.withColumn("_stem", F.coalesce(new_stem, "_stem"))


def _strip_final_letter(
    df: DataFrame, table: Mapping[str, str], region_start: Column
) -> DataFrame:
    patterns = (
        (
            f"(?<=[{REQUIRED_PRECEDING_LETTERS[suffix]}]){suffix}"
            if suffix in REQUIRED_PRECEDING_LETTERS
            else suffix
        )
        for suffix in table
    )
    new_stem = F.concat("_head", _map_lookup(F.col("_suffix"), table))
    in_region = F.length("_head") >= region_start
    split_df = _split_suffix(df, "|".join(patterns))
    return split_df.withColumn(
        "_stem", F.coalesce(F.when(in_region, new_stem), "_stem")
    )


def _without_final_letter(stem: Column) -> Column:
    head_length = F.length(stem) - 1
    in_r1 = head_length >= F.col("_r1")
    in_r2 = head_length >= F.col("_r2")
    has_silent_e = stem.endswith("e") & (
        in_r2 | (in_r1 & ~stem.rlike(f"{_SHORT_END}e$"))
    )
    return F.when(
        has_silent_e | (stem.endswith("ll") & in_r2), F.left(stem, head_length)
    ).otherwise(stem)
