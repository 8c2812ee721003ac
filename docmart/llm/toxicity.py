"""Toxicity by a linear classifier over character n-grams.

The features are the n-grams that a text has, each scaled by the log of the ratio in which toxic and other
texts have it (naive Bayes). Logistic regression over the scaled features then learns which to trust.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docmart.llm.arrow import texts
from docmart.llm.sampling import label_counts, labelled_sample

SLOTS = 1 << 20
SIZES = (3, 4, 5)
_PRIME = np.uint64(0x100000001B3)
_last = np.zeros(SLOTS, np.int32)


def ngrams(text: str) -> np.ndarray:
    """The distinct slots of the text's character n-grams, in lower case and with a space at either end."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    found, h = [], codes
    for n in range(2, max(SIZES) + 1):
        h = (h[:-1] * _PRIME) ^ codes[n - 1:]
        if n in SIZES:
            mixed = (h + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(44)).astype(np.int32))
    slots = np.concatenate(found)
    # Each slot remembers where it was written last, so that one place of each stays without sorting.
    place = np.arange(len(slots), dtype=np.int32)
    _last[slots] = place
    return slots[_last[slots] == place]


@dataclass(frozen=True)
class ToxicityModel:
    """One weight for each slot, naive Bayes scale included."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ngrams(text)].sum(), -500, 500))))


def train(docs: DataFrame, labels: DataFrame, *, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
          per_label: int = 3000, max_chars: int = 8000, min_chi2: float = 15.0, penalty: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit on about ``per_label`` texts that ``labels(id_col, label_col)`` labels 1 and as many labelled 0, up to ``max_chars`` characters of each.

    N-grams that go with the label by chance (chi-squared under ``min_chi2``) are left out. The share of label 1 among all labelled
    rows sets the bias. Without texts of both labels every score is that share, or 0 if there is no label.
    """
    counts = {label: n for label, n in label_counts(labels, label_col).items() if label in (0, 1)}
    rate = counts.get(1, 0) / max(1, sum(counts.values()))
    odds = float(np.log(max(rate, 1e-9) / max(1 - rate, 1e-9)))
    sample = labelled_sample(docs, labels, counts, label_col=label_col, per_label=per_label, max_chars=max_chars,
                             id_col=id_col, text_col=text_col)
    y = np.array([int(label) for label, _ in sample])
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(SLOTS, np.float32), odds)
    rows = [ngrams(text) for _, text in sample]
    have = {c: np.bincount(np.concatenate([r for r, v in zip(rows, y) if v == c]), minlength=SLOTS) for c in (0, 1)}
    texts_of = np.bincount(y)
    ratio = np.log((have[1] + 0.5) / (texts_of[1] + 1)) - np.log((have[0] + 0.5) / (texts_of[0] + 1))
    both = have[0] + have[1]
    expected = both * texts_of[1] / len(y)
    spread = expected * (1 - texts_of[1] / len(y)) * (1 - both / len(y))
    ratio[(have[1] - expected)**2 < min_chi2 * np.maximum(spread, 1e-9)] = 0
    rows = [r[ratio[r] != 0] for r in rows]
    used, column = np.unique(np.concatenate(rows), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    scaled = ratio[used][column]
    scaled /= np.sqrt(np.maximum(np.bincount(row, scaled**2, len(rows)), 1e-9)).mean()
    share = 1 / np.bincount(y)[y] / 2
    w, b = np.zeros(len(used)), 0.0
    speed_w, speed_b = np.zeros(len(used)), 0.0
    for step in range(steps):
        # Nesterov's accelerated gradient on the log loss, both labels weighing the same.
        look_w, look_b = w + 0.9 * speed_w, b + 0.9 * speed_b
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, look_w[column] * scaled, len(rows)) + look_b, -500, 500)))
        error = (p - y) * share
        speed_w = 0.9 * speed_w - 1.0 * (np.bincount(column, error[row] * scaled, len(used)) + penalty * look_w)
        speed_b = 0.9 * speed_b - 1.0 * error.sum()
        w, b = w + speed_w, b + speed_b
    size = np.sqrt(np.bincount(row, ratio[used][column]**2, len(rows))).mean()
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = w * ratio[used] / size
    return ToxicityModel(weights, b + odds)


def score(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and ``score`` from 0 to 1, over the whole text; higher means more likely toxic.

    A NULL text counts as empty and gets the score of a text without n-grams. Repeated rows and NULL ids stay;
    other columns are not read. An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([sent.value.score(t) for t in texts(b, text_col)], np.float64)
            yield pa.RecordBatch.from_arrays([b.column(id_col), pa.array(found)], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(run, T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())]))
