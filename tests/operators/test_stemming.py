"""Tests for the stemmer, covering each step of the published Porter2 algorithm."""

from itertools import product

from tallyhouse.operators import stemming
from tallyhouse.operators.stemming import with_stems
from tallyhouse.sources.literals import create_literal_df
from tests.support import collect_by_key

STEMS = """
    caresses:caress ponies:poni ties:tie cries:cri gaps:gap gas:gas kiwis:kiwi bus:bus class:class
    feed:feed agreed:agre bled:bled sing:sing motoring:motor luxuriated:luxuri hopping:hop
    hoping:hope falling:fall sized:size troubled:troubl filing:file failing:fail owed:owe
    snowed:snow boxed:box played:play saying:say cry:cri say:say by:by happy:happi yelled:yell
    relational:relat conditional:condit rational:ration hesitancy:hesit digitizer:digit
    radically:radic differently:differ vilely:vile analogously:analog operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope formality:formal sensitivity:sensit
    sensibility:sensibl geology:geolog pedagogy:pedagogi hopefully:hope endlessly:endless
    happily:happili triplicate:triplic formative:format demonstrative:demonstr formalize:formal
    electricity:electr goodness:good revival:reviv allowance:allow airliner:airlin
    adjustable:adjust replacement:replac agreement:agreement adoption:adopt opinion:opinion
    activate:activ effective:effect probate:probat rate:rate cease:ceas controlling:control
    roll:roll generously:generous generation:generat communism:communism arsenal:arsenal
    consignment:consign consistently:consist consolatory:consolatori conspiracy:conspiraci
    constable:constabl knightly:knight knives:knive kneeling:kneel knitting:knit
    skies:sky dying:die news:news early:earli innings:inning proceeds:proceed proceeding:proceed
    cafés:café 1990s:1990s
"""
VOWELS = set("aeiouy")


def ends_with_short_syllable(word):
    vowel_mask = [letter in VOWELS for letter in word[-3:]]
    return vowel_mask == [True, False] or (
        vowel_mask == [False, True, False] and word[-1] not in "wxY"
    )


def split_suffix(word, suffixes):
    suffix = max(
        (ending for ending in suffixes if word.endswith(ending)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def compute_reference_stem(raw_word):
    """Stem a word in pure Python, without regular expressions. Irregular words are not handled."""
    word = ""
    for letter in raw_word:
        word += "Y" if letter == "y" and (not word or word[-1] in VOWELS) else letter
    pairs = enumerate(zip(word, word[1:]), start=2)
    region_starts = [
        pos for pos, (prev, curr) in pairs if prev in VOWELS and curr not in VOWELS
    ]
    if word.startswith(("gener", "commun", "arsen")):
        region_starts = region_starts[1:]
    r1, r2 = (region_starts + [len(word)] * 2)[:2]

    stem, suffix = split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and VOWELS & set(stem[:-1]):
        word = stem

    stem, suffix = split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and VOWELS & set(stem):
        needs_e = stem.endswith(("at", "bl", "iz")) or (
            len(stem) <= r1 and ends_with_short_syllable(stem)
        )
        is_doubled = stem[-2:] in [2 * letter for letter in "bdfgmnprt"]
        word = stem + "e" if needs_e else stem[:-1] if is_doubled else stem
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    for replacements, region_start in (
        (stemming.STEP_2, r1),
        (stemming.STEP_3, r1),
        (stemming.STEP_4, r2),
    ):
        stem, suffix = split_suffix(word, replacements)
        has_valid_ending = stem[-1:] in stemming.REQUIRED_PRECEDING_LETTERS.get(
            suffix, stem
        )
        if (
            suffix
            and has_valid_ending
            and len(stem) >= (r2 if suffix == "ative" else region_start)
        ):
            word = stem + replacements[suffix]

    stem = word[:-1]
    in_r2 = len(stem) >= r2
    in_long_r1 = len(stem) >= r1 and not ends_with_short_syllable(stem)
    if (word.endswith("e") and (in_r2 or in_long_r1)) or (
        word.endswith("ll") and in_r2
    ):
        word = stem
    return word.replace("Y", "y")


def test_root_and_suffix_combinations_match_reference_stemmer(spark):
    roots = "t ow hop hopp fall play yell agr troubl geol adopt luxuriat gener commun".split()
    suffixes = ["", *stemming.STEP_2, *stemming.STEP_3, *stemming.STEP_4]
    endings = ["", "e", "s", "y", "ies", "ed", "eed", "ing", "ingly"]
    synthetic_words = {
        word
        for word in map("".join, product(roots, suffixes, endings))
        if len(word) > 2
    }
    words_df = create_literal_df(
        spark, [(word,) for word in synthetic_words], "word string"
    )

    stems = collect_by_key(with_stems(words_df, "word", "stem"), "word", "stem")

    assert stems == {word: compute_reference_stem(word) for word in synthetic_words}


def test_stems(spark):
    expected = dict(pair.split(":") for pair in STEMS.split())
    words_df = create_literal_df(spark, [(word,) for word in expected], "word string")
    assert (
        collect_by_key(with_stems(words_df, "word", "stem"), "word", "stem") == expected
    )


def test_long_word_does_not_cause_catastrophic_backtracking(spark):
    words_df = spark.range(200_000, 200_001).selectExpr(
        "repeat('ba', int(id)) || 'ting' AS word"
    )
    assert with_stems(words_df, "word", "stem").first().stem == "ba" * 199_999 + "b"
