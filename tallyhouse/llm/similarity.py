"""Near-duplicate criteria and per-task verification of bounded candidate batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tallyhouse.arguments import require_positive
from tallyhouse.llm.batches import Rows
from tallyhouse.llm.similarity_sketch import min_sketch_matches, shingles

_SCREEN_MISS_RATE = 1e-8


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH settings for near-duplicate detection.

    With the default bands, the probability that a pair shares no bucket is five in a million at
    exactly 80% similarity, and below one in a hundred million at 85%. The tile limits bound task
    memory without changing the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_width: int = 6
    block_nodes: int = 400
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            require_positive(name, value)

    @property
    def coordinates(self) -> int:
        """The length of a sketch."""
        return self.bands * self.band_width

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the set of word shingles for a text."""
        return shingles(text, self.shingle_words)

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two non-empty shingle sets meet the threshold by exact Jaccard similarity."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


class TileMember(NamedTuple):
    """A node in a `tile` (an LSH bucket and two of its blocks); `second` flags the second block."""

    tile: list[int]
    second: bool
    node: int
    root: int
    n_shingles: int
    sketch: bytes
    text: bytes | None = None


def verified_pairs(rows: Rows, similarity: SimilarityConfig) -> Rows:
    """Yield the near-duplicate pairs from rows of (pivot, pivot text, node, node text)."""
    for (pivot, pivot_text), candidates in groupby(rows, itemgetter(0, 1)):
        pivot_shingles = similarity.shingles(pivot_text)
        for _, _, node, text in candidates:
            if similarity.links(pivot_shingles, similarity.shingles(text)):
                yield node, pivot


def screened_members(rows: Rows, similarity: SimilarityConfig) -> Rows:
    """Yield members that are in a candidate pair. Expects rows sorted by tile, without texts."""
    for members, candidate_mask in _iter_tile_candidates(rows, similarity):
        has_candidate = candidate_mask.any(axis=0) | candidate_mask.any(axis=1)
        yield from (members[index][:-1] for index in np.flatnonzero(has_candidate))


def spanning_links(rows: Rows, similarity: SimilarityConfig) -> Rows:
    """Verify each tile's candidate pairs on full shingle sets, skipping already connected pairs."""
    for members, candidate_mask in _iter_tile_candidates(rows, similarity):
        get_shingles = cache(similarity.shingles)
        components = np.array([member.root for member in members])
        for a in np.flatnonzero(candidate_mask.any(axis=1)):
            for b in np.flatnonzero(candidate_mask[a] & (components != components[a])):
                left, right = members[a], members[b]
                is_disconnected = components[a] != components[b]
                if is_disconnected and similarity.links(
                    get_shingles(left.text), get_shingles(right.text)
                ):
                    yield left.root, right.root
                    components[components == components[b]] = components[a]


def _iter_tile_candidates(
    rows: Rows, similarity: SimilarityConfig
) -> Iterator[tuple[list[TileMember], np.ndarray]]:
    """Yield each tile's members and a mask of the pairs that pass the size and sketch filters."""
    threshold = similarity.min_percent / 100
    min_matches = min_sketch_matches(
        similarity.coordinates, threshold, _SCREEN_MISS_RATE
    )
    for (bucket, first_block, second_block), group in groupby(rows, itemgetter(0)):
        members = [TileMember(*row) for row in group]
        columns = TileMember(*zip(*members))
        in_second_block, roots, sizes = map(
            np.array, (columns.second, columns.root, columns.n_shingles)
        )
        sketches = np.frombuffer(b"".join(columns.sketch), np.uint8).reshape(
            len(members), -1
        )
        size_mask = 100 * sizes[:, None] >= similarity.min_percent * sizes
        candidate_mask = np.triu((roots[:, None] != roots) & size_mask & size_mask.T)
        if first_block != second_block:
            candidate_mask &= in_second_block[:, None] != in_second_block
        band = bucket % similarity.bands
        for index in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(candidate_mask[index])
            matches = sketches[candidates] == sketches[index]
            is_candidate = np.count_nonzero(matches, axis=1) >= min_matches
            # Deduplicate across bands: keep a pair only in the first band where it shares a bucket.
            band_matches = matches[is_candidate].reshape(
                -1, similarity.bands, similarity.band_width
            )
            is_candidate[is_candidate] = ~band_matches[:, :band].all(axis=2).any(axis=1)
            candidate_mask[index, candidates] = is_candidate
        yield members, candidate_mask
