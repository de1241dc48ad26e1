"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

import math
from collections.abc import Collection

import numpy as np
import xxhash

from tallyhouse.llm.batches import mix64

_EMPTY = np.iinfo(np.uint64).max
_ROUND_STRIDE = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, size: int) -> set[bytes]:
    """Return the distinct `size`-word shingles, ASCII-lowercased. Fewer words form one shingle."""
    words = text.lower().split()
    width = min(size, len(words))
    return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))


def hash_elements(elements: Collection[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each element."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, elements), np.uint64, len(elements)
    )


def sketch(elements: Collection[bytes], size: int) -> bytes:
    """Compute a similarity sketch of a non-empty set, with `size` one-byte coordinates.

    Each round assigns every element to a bin with a value greater than all values from earlier
    rounds, and each bin keeps its minimum. The first `size` rounds choose bins by hash; the next
    `size` each fill one fixed bin, so none stays empty. Two sketches match at a coordinate with
    probability J + (1 - J) / 256, where J is the Jaccard similarity of their sets.
    """
    hashes = hash_elements(elements)
    bins = np.full(size, _EMPTY)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(hashes))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + rounds * _ROUND_STRIDE)
        bin_indices = np.where(
            rounds < size, ((round_hashes >> 32) * np.uint64(size)) >> 32, rounds % size
        )
        values = (rounds << 32) | (round_hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, bin_indices.ravel().astype(np.intp), values.ravel())
        if bins.max() < _EMPTY:
            break
    return bins.astype(np.uint8).tobytes()


def min_sketch_matches(size: int, similarity: float, miss_rate: float) -> int:
    """Return the match threshold that keeps false negatives below `miss_rate` at this similarity.

    The number of matching coordinates obeys the Chernoff bound for independent trials.
    """
    if similarity >= 1:
        return size
    for n_matches in range(math.floor(size * similarity), 0, -1):
        match_rate = n_matches / size
        kl_divergence = match_rate * math.log(match_rate / similarity)
        kl_divergence += (1 - match_rate) * math.log(
            (1 - match_rate) / (1 - similarity)
        )
        if size * kl_divergence >= -math.log(miss_rate):
            return n_matches
    return 0
