"""Suffix sorting of repetitive text by prefix-free parsing (Boucher et al., 2019).

A trigger is a short window whose rolling hash is divisible by a given modulus. A phrase runs from
one trigger through the next. Phrase suffixes longer than a trigger form a prefix-free set, so two
text suffixes can be compared by the remainder of their phrases, with ties broken by the phrases
that follow. Repetitive text has few distinct phrases, so sorting the dictionary and the parse is
much cheaper than sorting the full text.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import rolling_hashes

_BYTES_IN_FIRST_KEY = 7


@dataclass(frozen=True)
class PrefixFreeParse:
    """A sorted phrase dictionary, the text encoded as phrase ranks, and phrase start offsets."""

    dictionary: list[bytes]
    parse: np.ndarray
    starts: np.ndarray


def parse_text(
    text: bytes, trigger_bytes: int = 6, modulus: int = 16
) -> PrefixFreeParse:
    """Split text into phrases that overlap by one trigger. The last phrase runs to the end."""
    hashes = rolling_hashes(np.frombuffer(text, np.uint8), trigger_bytes)
    starts = np.append(0, np.flatnonzero(hashes[1:] % modulus == 0) + 1)
    ends = np.append(starts[1:] + trigger_bytes, len(text))
    phrases = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    dictionary = sorted(set(phrases))
    ranks = {phrase: rank for rank, phrase in enumerate(dictionary)}
    return PrefixFreeParse(
        dictionary, np.array([ranks[phrase] for phrase in phrases]), starts
    )


def suffix_order(parsed: PrefixFreeParse, positions: np.ndarray) -> np.ndarray:
    """Return the indices that sort `positions` by the text suffix starting at each position."""
    lengths = np.array([len(phrase) for phrase in parsed.dictionary])
    phrase_indices = np.searchsorted(parsed.starts, positions, side="right") - 1
    dictionary_offsets = (np.cumsum(lengths) - lengths)[parsed.parse[phrase_indices]]
    dictionary_ranks = _dictionary_ranks(parsed.dictionary, lengths)
    suffix_lengths = np.arange(len(parsed.parse), 0, -1)
    parse_ranks = np.append(_suffix_ranks(parsed.parse, suffix_lengths, depth=1), 0)
    phrase_suffix_ranks = dictionary_ranks[
        dictionary_offsets + positions - parsed.starts[phrase_indices]
    ]
    return np.argsort(
        phrase_suffix_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1]
    )


def _dictionary_ranks(dictionary: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """Rank every suffix of every phrase. Equal suffixes of different phrases share a rank."""
    symbols = np.frombuffer(b"".join(dictionary), np.uint8).astype(np.int64) + 1
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(symbols))
    keys = symbols
    for offset in range(1, _BYTES_IN_FIRST_KEY):
        keys = (keys << 9) | _lookahead(symbols, suffix_lengths, offset)
    return _suffix_ranks(keys, suffix_lengths, _BYTES_IN_FIRST_KEY)


def _suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array by prefix doubling from keys of `depth` symbols."""
    n_classes = 0
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks += 1
        if len(unique_keys) in (n_classes, len(keys)):
            return ranks
        n_classes = len(unique_keys)
        keys = ranks * (n_classes + 1) + _lookahead(ranks, suffix_lengths, depth)
        depth *= 2


def _lookahead(
    values: np.ndarray, suffix_lengths: np.ndarray, offset: int
) -> np.ndarray:
    """Return the values `offset` positions ahead, or 0 past the end of each string."""
    return np.where(suffix_lengths > offset, np.roll(values, -offset), 0)
