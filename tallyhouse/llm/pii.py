"""Detect and redact PII with fixed rules and a boosted-tree classifier over candidate spans."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Rows, map_rows
from tallyhouse.llm.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.pii_examples import Example, generate_examples
from tallyhouse.llm.pii_spans import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
    find_candidate_lines,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_DEFAULT_EXAMPLES = 6000
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree PII classifier with calibration and a probability threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return (kind, start, end, is_base_match) for each PII span, sorted by start and kind."""
        detections = []
        for line in find_candidate_lines(text):
            base_spans = list(find_base_spans(text, *line))
            model_spans = _drop_overlapping_spans(
                self._accepted(text, find_candidate_spans(text, *line)), base_spans
            )
            detections += [(*span, True) for span in base_spans] + [
                (*span, False) for span in model_spans
            ]
        return sorted(
            detections, key=lambda span: (span[1], KINDS.index(span[0]), span[2])
        )

    def redact(self, text: str) -> str:
        """Replace each PII span with a placeholder such as [EMAIL], merging overlapping spans."""
        parts, position = [], 0
        for kind, start, end, _ in self.find(text):
            if start >= position:
                parts += [text[position:start], f"[{kind.upper()}]"]
            position = max(position, end)
        return "".join(parts) + text[position:]

    def _accepted(self, text: str, candidates: Iterable[Span]) -> list[Span]:
        """Return candidates that meet their threshold, by descending probability times length."""
        accepted, (slope, intercept) = [], self.calibration
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            feature_matrix = np.array([features(text, span) for span in batch], float)
            probs = sigmoid(slope * self.trees.scores(feature_matrix) + intercept)
            accepted += [
                (prob * (span.start - span.end), span)
                for prob, span in zip(probs, batch)
                if prob >= self.thresholds[span.kind]
            ]
        return [span for _, span in sorted(accepted)]


def train_detector(examples: Iterable[Example], precision: float = 0.98) -> PiiDetector:
    """Train a detector on 75% of the labelled examples and calibrate it on the rest.

    Each kind's threshold is the lowest probability, at least 0.5, that achieves `precision` on
    the held-out candidates. The trees are trained on exact span boundaries, but threshold selection
    counts any overlap with PII as correct, so off-by-one candidates don't inflate the threshold.
    """
    samples = [
        (
            features(text, span),
            span in true_spans,
            _overlaps_any(span, true_spans),
            span.kind,
            i % 4 == 0,
        )
        for i, (text, true_spans) in enumerate(examples)
        for line in find_candidate_lines(text)
        for span in find_candidate_spans(text, *line)
    ]
    if len({(label, is_held_out) for _, label, *_, is_held_out in samples}) < 4:
        raise ValueError("the examples need more true and more false candidates")
    feature_matrix, labels, overlaps_pii, kinds, held_out = map(np.array, zip(*samples))
    labels = labels.astype(float)
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out])
    scores, is_correct, kinds = (
        trees.scores(feature_matrix[held_out]),
        overlaps_pii[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_calibration(scores, labels[held_out])
    probs = sigmoid(slope * scores + intercept)
    thresholds = {
        k: _select_threshold(probs[kinds == k], is_correct[kinds == k], precision)
        for k in KINDS
    }
    return PiiDetector(trees, (slope, intercept), thresholds)


def fit_detector(
    labelled_docs: DataFrame, max_rows: int = 20_000, precision: float = 0.98
) -> PiiDetector:
    """Run `train_detector` on up to `max_rows` rows of (text, spans), sampled by text hash."""
    sample = (
        labelled_docs.select("text", "spans")
        .dropna()
        .orderBy(F.xxhash64("text"))
        .take(max_rows)
    )
    examples = (
        (text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in sample
    )
    return train_detector(examples, precision)


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained on synthetic examples, for corpora without labelled spans."""
    return train_detector(generate_examples(_DEFAULT_EXAMPLES))


def find_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Return doc_id and the PII `spans` in the full text of each row of `docs` (doc_id, text).

    Offsets are in code points and ends are exclusive. Base-rule spans are always included.
    Classifier spans never overlap each other or lie entirely within a base span.

    Null text is treated as empty. Each input row produces one output row, including duplicates
    and null ids. Other columns are ignored.
    """
    detector = detector or default_detector()

    def detect_spans(rows: Rows) -> Rows:
        return ((doc_id, detector.find(text)) for doc_id, text in rows)

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text())
    return map_rows(texts, detect_spans, f"doc_id bigint, spans {SPANS_TYPE}")


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace PII in the text column with placeholders, preserving nulls and all other columns."""
    detector = detector or default_detector()

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        py_texts = (text.as_py() for text in texts)
        return pa.array(
            (text and detector.redact(text) for text in py_texts),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn(
        "text", redact_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def _drop_overlapping_spans(
    ranked_spans: list[Span], base_spans: list[Span]
) -> list[Span]:
    """Greedily select disjoint spans in rank order, then drop any fully covered by base spans."""
    boundaries, selected = [], []
    for span in ranked_spans:
        index = bisect_right(boundaries, span.start)
        if index % 2 == 0 and index == bisect_left(boundaries, span.end):
            boundaries[index:index] = span.start, span.end
            selected.append(span)
    covered = {offset for span in base_spans for offset in range(span.start, span.end)}
    return [
        span for span in selected if not covered.issuperset(range(span.start, span.end))
    ]


def _overlaps_any(span: Span, others: list[Span]) -> bool:
    return any(span.start < other.end and other.start < span.end for other in others)


def _select_threshold(
    probs: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    thresholds = np.arange(50, 100) / 100
    predicted = probs >= thresholds[:, None]
    meets_precision = (predicted & is_correct).sum(axis=1) >= precision * predicted.sum(
        axis=1
    )
    return float(thresholds[meets_precision.argmax() if meets_precision.any() else -1])
