"""Language identification with one bit-sliced Bloom filter of character n-grams.

All languages share the hash functions, and a slot of the filter holds one bit per language. The
bitwise AND of an n-gram's slots is therefore the set of all languages that contain it.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Rows, map_rows, rolling_hashes
from tallyhouse.llm.corpus import valid_utf8_text, workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_SPACE = ord(" ")
_CHARS_PER_CHUNK = 1 << 16
_MAX_PENDING_NGRAMS = 1 << 22


@dataclass(frozen=True)
class FilterConfig:
    """N-gram selection and hashing settings for the Bloom filter.

    Each language keeps the n-grams with a relative frequency of at least `min_share` in its
    training data, so it has at most 1 / `min_share` of them regardless of corpus size.
    """

    orders: tuple[int, ...] = (2, 4)
    min_share: float = 1e-5
    slot_bits: int = 19
    probes: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.slot_bits * self.probes <= 64:
            raise ValueError("the probes must fit into one 64-bit hash")

    def grams(self, text: str, letter_table: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the hashes of all n-grams in `text` that contain a letter, in bounded chunks."""
        padded = f" {text} "
        for start in range(0, len(padded), _CHARS_PER_CHUNK):
            chunk = padded[start : start + _CHARS_PER_CHUNK + max(self.orders) - 1]
            symbols = letter_table[np.frombuffer(chunk.encode("utf-32-le"), "<u4")]
            letter_cumsum = np.append(0, np.cumsum(symbols != _SPACE))
            for order in self.orders:
                has_letter = (letter_cumsum[order:] != letter_cumsum[:-order])[
                    :_CHARS_PER_CHUNK
                ]
                yield rolling_hashes(symbols, order)[:_CHARS_PER_CHUNK][has_letter]

    def slots(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot index of every n-gram, one array per probe."""
        signed = ngrams.view(np.int64)
        mask = (1 << self.slot_bits) - 1
        return (
            (signed >> (probe * self.slot_bits)) & mask for probe in range(self.probes)
        )


@dataclass(frozen=True)
class LanguageFilter:
    """A fitted filter: languages by descending training size, and a packed bitmask per slot."""

    design: FilterConfig
    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filter(
    docs: DataFrame, config: FilterConfig = FilterConfig()
) -> LanguageFilter:
    """Count the n-grams of all `docs` (text, lang) and build the filter from the frequent ones.

    Rows with a null lang or no letters are ignored. The filter's size depends only on `config`
    and the number of languages, which must not exceed `MAX_LANGUAGES`.
    """

    def count_partition_ngrams(rows: Rows) -> Rows:
        letter_table = _build_letter_table()
        pending = {}
        n_pending = 0
        for lang, text in rows:
            for ngrams in config.grams(text, letter_table):
                pending.setdefault(lang, []).append(ngrams)
                n_pending += len(ngrams)
                if n_pending >= _MAX_PENDING_NGRAMS:
                    yield from _count_ngrams(pending)
                    pending, n_pending = {}, 0
        yield from _count_ngrams(pending)

    def build_bit_slice(profile: pa.Table) -> pa.Table:
        bits = np.zeros(1 << config.slot_bits, bool)
        for slots in config.slots(profile["gram"].to_numpy()):
            bits[slots] = True
        return pa.table(
            {"lang": profile["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    labelled = docs.select(F.col("lang").cast("string"), valid_utf8_text()).dropna()
    partial_counts = map_rows(
        labelled,
        count_partition_ngrams,
        "lang string, gram array<bigint>, n array<bigint>",
    )
    with workspace(docs.sparkSession) as scratch:
        counts = scratch.stage(
            partial_counts.select("lang", F.inline(F.arrays_zip("gram", "n")))
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
        )
        totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        ranked = totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(ranked) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
        profiles = counts.join(F.broadcast(totals), "lang").filter(
            F.col("n") >= config.min_share * F.col("total")
        )
        slices = dict(
            profiles.groupBy("lang")
            .applyInArrow(build_bit_slice, "lang string, bits binary")
            .collect()
        )
    return _interleave_bit_slices(
        config, {row.lang: slices[row.lang] for row in ranked if row.lang in slices}
    )


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Return doc_id, lang_pred and score for each row of `docs` (doc_id, text), using its full text.

    A language's score is the fraction of the text's n-grams that it contains, corrected for its
    false positive rate. The highest score wins, and ties go to the language with more training data.
    A text that is null or has no letters is `UNDETERMINED` with score 0, as is every text if the
    model has no languages. Duplicate rows and null ids are preserved; other columns are ignored.
    """
    config = model.design
    languages = model.languages
    fp_rates = model.false_positive_rates
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(model.masks)

    def predict(rows: Rows) -> Rows:
        letter_table = _build_letter_table()
        masks = broadcast_masks.value
        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        for doc_id, text in rows:
            histograms = np.zeros((masks.shape[1], 256))
            n_ngrams = 0
            for ngrams in config.grams(text, letter_table):
                match_masks = np.bitwise_and.reduce(
                    [masks.take(s, axis=0) for s in config.slots(ngrams)]
                )
                for histogram, byte_column in zip(histograms, match_masks.T):
                    histogram += np.bincount(byte_column, minlength=256)
                n_ngrams += len(ngrams)
            if not (n_ngrams and languages):
                yield doc_id, UNDETERMINED, 0.0
                continue
            popcounts = (histograms @ byte_to_bits).ravel()[: len(languages)]
            scores = (popcounts / n_ngrams - fp_rates) / (1 - fp_rates)
            yield doc_id, languages[scores.argmax()], min(
                max(float(scores.max()), 0.0), 1.0
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    return map_rows(texts, predict, "doc_id bigint, lang_pred string, score double")


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    letters = code_points[np.char.isalpha(code_points.view("<U1"))]
    table = np.full(len(code_points), _SPACE, np.uint32)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table


def _count_ngrams(ngrams_by_lang: dict[str, list[np.ndarray]]) -> Rows:
    for lang, ngrams in ngrams_by_lang.items():
        yield lang, *np.unique(
            np.concatenate(ngrams).view(np.int64), return_counts=True
        )


def _interleave_bit_slices(
    config: FilterConfig, slices: dict[str, bytes]
) -> LanguageFilter:
    """Transpose one bit array per language into one bitmask per slot."""
    masks = np.zeros((1 << config.slot_bits, (len(slices) + 7) // 8), np.uint8)
    fill_ratios = np.zeros(len(slices))
    for lang_index, packed in enumerate(slices.values()):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[:, lang_index // 8] |= bits << (7 - lang_index % 8)
        fill_ratios[lang_index] = bits.mean()
    if (fill_ratios == 1).any():
        raise ValueError(
            "a language fills its whole filter; raise slot_bits or min_share"
        )
    return LanguageFilter(config, list(slices), masks, fill_ratios**config.probes)
