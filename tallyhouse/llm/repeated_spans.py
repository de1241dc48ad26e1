"""Exact substring deduplication: remove every span that occurred earlier in the corpus.

Identical windows are adjacent in the corpus's suffix array, but only windows that could match need
to be sorted together. The corpus is therefore split into batches that are sorted independently:

1. A window's anchor (minimizer) is the minimum hash of its k-grams. Identical windows have the
   same anchor, and consecutive windows usually share one: such a run is a segment.
2. A segment with a unique anchor contains no duplicates. This filters out most of the text.
3. The remaining segments are grouped by anchor and deduplicated, keeping the earliest position. A
   hot anchor is split by re-anchoring its segments on longer k-grams, up to the full window.
4. Each batch, which is highly repetitive text, is suffix-sorted using prefix-free parsing. In
   every run of identical windows, compared byte by byte, the first occurrence is kept.

Exact duplicates need no suffix sort: duplicate texts are detected by SHA-256, and duplicates of an
anchor's only distinct segment by their bytes. Rolling hashes are used only for partitioning, so a
collision costs time but never changes the result.
"""

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.llm.batches import Rows, map_rows, rolling_hashes, find_true_runs
from tallyhouse.llm.corpus import DOC_KEY, doc_key, text_or_empty, workspace
from tallyhouse.llm.prefix_free import parse_text, suffix_order
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources.scratch import Scratch, stage

# Anchor k-gram length as a fraction of the window: the initial value, then those for hot anchors.
_ANCHOR_WIDTH_RATIOS = (0.4, 0.8, 1.0)
_SEGMENT_WINDOWS = 256
_WINDOWS_PER_CHUNK = 1 << 16
_PART_BYTES = 1 << 18
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, hot_threshold: int = 1000
) -> DataFrame:
    """Remove each byte of `docs` (doc_id, text) covered by a `window`-byte substring seen earlier.

    Earlier means in a smaller doc_id or at a lower offset in the same text, based on the input.
    Returns doc_id, n_bytes, removed (maximal spans as start and exclusive end) and kept, the
    remaining UTF-8 bytes; a span may split a character. Anchors with more than `hot_threshold`
    distinct segments are split, which bounds task memory without changing the result.

    Null text is treated as empty. Each input row produces one output row; rows with the same id
    and text count as one document and get the same result. Null ids sort first, and different
    texts with the same id are ordered by hash. Other columns are ignored.
    """
    require_positive("window", window)
    texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    widths = [max(1, round(window * ratio)) for ratio in _ANCHOR_WIDTH_RATIOS]
    with workspace(docs.sparkSession) as scratch:
        duplicates = scratch.stage(_find_exact_duplicates(texts, window, scratch))
        deduplicated = lookup(
            texts, broadcast_if_small(duplicates.select("doc_key")), "doc_key", "anti"
        )
        candidates = _find_candidate_segments(deduplicated, window, widths[0], scratch)
        segments = _split_hot_anchors(
            _extract_segment_texts(texts, candidates, window),
            window,
            widths[1:],
            hot_threshold,
            scratch,
        )
        first_occurrences = map_rows(
            segments.repartition("anchor").sortWithinPartitions("anchor"),
            partial(_find_first_occurrences, window=window),
            f"{DOC_KEY}, start int, windows int",
        )
        spans = stage(
            _find_spans_to_remove(candidates, first_occurrences, window).union(
                duplicates
            )
        )
    with_spans = lookup(texts, spans, "doc_key")
    with_spans = with_spans.withColumn(
        "removed", F.coalesce("removed", F.array().cast(_SPANS_TYPE))
    )
    n_bytes = F.length("text").cast("bigint").alias("n_bytes")
    return with_spans.select(
        "doc_key.doc_id", n_bytes, "removed", _text_outside_spans().alias("kept")
    )


def _find_exact_duplicates(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return doc_key and a full-length `removed` span for each duplicate of an earlier text."""
    digests = scratch.stage(
        texts.filter(F.length("text") >= window).select(
            "doc_key",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.length("text").alias("end"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_key").alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup(digests, groups.filter(F.col("n") > 1), "digest", "inner")
    full_span = F.array(F.struct(F.lit(0).alias("start"), "end")).alias("removed")
    return (
        duplicates.filter(F.col("doc_key") != F.col("first"))
        .select("doc_key", full_span)
        .distinct()
    )


def _split_into_segments(
    text: bytes, window: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's anchor, start and window count. Requires at least `window` bytes."""
    data, chunks = np.frombuffer(text, np.uint8), []
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = rolling_hashes(
            data[offset : offset + _WINDOWS_PER_CHUNK + window - 1], width
        )
        anchors, covered = hashes, width
        while covered < window:
            step = min(covered - width + 1, window - covered)
            anchors = np.minimum(anchors[:-step], anchors[step:])
            covered += step
        starts = _segment_starts(anchors, hashes).astype(np.int32)
        lengths = np.diff(starts, append=np.int32(len(anchors)))
        chunks.append((anchors[starts].view(np.int64), starts + offset, lengths))
    anchors, starts, lengths = map(np.concatenate, zip(*chunks))
    return anchors, starts, lengths


def _segment_starts(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the window indices where the anchor changes, plus extra splits in periodic text.

    In periodic text, a run with one anchor can be long and contain duplicate windows. This only
    happens if the anchor's k-gram slides out of the window while the minimum hash stays the same.
    Such runs are split so that their anchor counts as recurring.
    """
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    starts = np.flatnonzero(is_start)
    ends = np.append(starts[1:], len(anchors))
    recurrences = np.flatnonzero(
        ~is_start[1:] & (hashes[: len(anchors) - 1] == anchors[:-1])
    )
    for run in np.unique(np.searchsorted(starts, recurrences, side="right") - 1):
        is_start[starts[run] + 1 : ends[run] : _SEGMENT_WINDOWS] = True
    return np.flatnonzero(is_start)


def _find_candidate_segments(
    texts: DataFrame, window: int, width: int, scratch: Scratch
) -> DataFrame:
    """Collect segments with a recurring anchor into `suspects`, for each document that has any."""

    def segment_texts(rows: Rows) -> Rows:
        return (
            (key, *_split_into_segments(text, window, width))
            for key, text in rows
            if len(text) >= window
        )

    schema = f"{DOC_KEY}, anchor array<bigint>, start array<int>, windows array<int>"
    fields = ["start", "windows", "anchor"]
    per_document = map_rows(texts, segment_texts, schema)
    segments = scratch.stage(
        per_document.select("doc_key", F.inline(F.arrays_zip(*fields)))
    )
    recurring_anchors = scratch.stage(_find_frequent_anchors(segments, 1))
    candidates = scratch.stage(
        lookup(segments, recurring_anchors, "anchor", "semi")
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct(*fields)).alias("suspects"))
    )
    scratch.free(segments, recurring_anchors)
    return candidates


def _find_frequent_anchors(segments: DataFrame, threshold: int) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > threshold)
        .select("anchor")
    )


def _extract_segment_texts(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per candidate segment: doc_key, anchor, start and the segment's text."""

    def with_text(segment: Column) -> Column:
        text = F.substring(
            "text", segment["start"] + 1, segment["windows"] + (window - 1)
        )
        return segment.dropFields("windows").withField("text", text)

    joined = lookup(texts, candidates, "doc_key", "inner")
    return joined.select("doc_key", F.inline(F.transform("suspects", with_text)))


def _split_hot_anchors(
    segments: DataFrame,
    window: int,
    longer_widths: list[int],
    hot_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and recursively split those with hot anchors."""
    first = F.min(F.struct("doc_key", "start")).alias("first")
    distinct = scratch.stage(
        segments.groupBy("anchor", "text")
        .agg(first)
        .select("anchor", "text", "first.*")
    )
    if (
        not longer_widths
        or (
            hot_anchors := scratch.stage(
                _find_frequent_anchors(distinct, hot_threshold)
            )
        ).isEmpty()
    ):
        return distinct

    def resegment(rows: Rows) -> Rows:
        for _, text, key, offset in rows:
            columns = (
                column.tolist()
                for column in _split_into_segments(text, window, longer_widths[0])
            )
            for anchor, start, n_windows in zip(*columns):
                yield anchor, text[
                    start : start + n_windows + window - 1
                ], key, offset + start

    hot_anchors = broadcast_if_small(hot_anchors)
    resegmented = map_rows(
        lookup(distinct, hot_anchors, "anchor", "semi"), resegment, distinct.schema
    )
    unchanged = lookup(distinct, hot_anchors, "anchor", "anti")
    return unchanged.unionByName(
        _split_hot_anchors(
            resegmented, window, longer_widths[1:], hot_threshold, scratch
        )
    )


def _find_first_occurrences(rows: Rows, window: int) -> Rows:
    """Yield first-occurrence windows from anchor-sorted segments, batching whole anchor groups."""
    batch, batch_bytes = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        (_, text, key, start), *other_segments = segments = list(group)
        n_windows = len(text) - window + 1
        # If a segment has duplicate windows, the substring common to all its windows recurs in it.
        if (
            not other_segments
            and text.find(text[n_windows - 1 : window], n_windows) < 0
        ):
            yield key, start, n_windows
            continue
        batch += segments
        batch_bytes += sum(len(segment[1]) for segment in segments)
        if batch_bytes >= _PART_BYTES:
            yield from _first_occurrence_runs(batch, window)
            batch, batch_bytes = [], 0
    if batch:
        yield from _first_occurrence_runs(batch, window)


def _first_occurrence_runs(batch: list[tuple], window: int) -> Rows:
    """Yield doc_key, start and length for each run of windows with no earlier occurrence."""
    _, segment_texts, doc_keys, starts = zip(*batch)
    sort_keys = [
        (key["doc_id"] is not None, key["doc_id"], key["text_hash"]) for key in doc_keys
    ]
    rank = {key: index for index, key in enumerate(sorted(set(sort_keys)))}
    doc_keys_by_rank = {
        rank[sort_key]: key for sort_key, key in zip(sort_keys, doc_keys)
    }
    text = b"".join(segment_texts)
    lengths = np.array([len(segment) for segment in segment_texts])
    offsets = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    positions = np.flatnonzero(offsets <= np.repeat(lengths - window, lengths))
    packed_starts = np.array(
        [rank[key] << 32 | start for key, start in zip(sort_keys, starts)]
    )
    packed_positions = np.repeat(packed_starts, lengths) + offsets

    ordered = positions[suffix_order(parse_text(text), positions)]
    windows = sliding_window_view(np.frombuffer(text, np.uint8), window)[ordered]
    is_new_window = np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    earliest = np.sort(
        np.minimum.reduceat(packed_positions[ordered], np.flatnonzero(is_new_window))
    )
    run_starts = np.flatnonzero(np.append(True, np.diff(earliest) > 1))
    run_lengths = np.diff(run_starts, append=len(earliest))
    for packed, length in zip(earliest[run_starts].tolist(), run_lengths.tolist()):
        yield doc_keys_by_rank[packed >> 32], packed & 0xFFFFFFFF, length


def _find_spans_to_remove(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return the byte spans covered by duplicate windows, for each document that has any."""

    def find_duplicate_spans(rows: Rows) -> Rows:
        for key, starts, counts, first_starts, first_counts in rows:
            is_duplicate = np.zeros(max(starts) + max(counts) + window, bool)
            for start, count in zip(starts, counts):
                is_duplicate[start : start + count] = True
            for start, count in zip(first_starts or (), first_counts or ()):
                is_duplicate[start : start + count] = False
            for start, end in zip(*find_true_runs(is_duplicate)):
                is_duplicate[start : end + window - 1] = True
            if spans := list(
                zip(*(bounds.tolist() for bounds in find_true_runs(is_duplicate)))
            ):
                yield key, spans

    first_occurrences_by_doc = first_occurrences.groupBy("doc_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("originals")
    )
    joined = candidates.join(first_occurrences_by_doc, "doc_key", "left").select(
        "doc_key",
        "suspects.start",
        "suspects.windows",
        F.col("originals.start").alias("original_start"),
        F.col("originals.windows").alias("original_windows"),
    )
    return map_rows(joined, find_duplicate_spans, f"{DOC_KEY}, removed {_SPANS_TYPE}")


def _text_outside_spans() -> Column:
    """Return the bytes of `text` outside the spans in `removed`."""
    starts = F.array_prepend("removed.end", 0)
    ends = F.array_append("removed.start", F.length("text"))
    substrings = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    return F.array_join(substrings, "").cast("binary")
