"""Text quality by compression.

One Zstandard dictionary is built from good text and one from bad.  A text that
resembles good text gets smaller with the first than with the second; the
difference of both sizes, divided by the text's own, is put through a logistic
curve fitted to labelled texts.  Long texts are compressed in pieces, because later
parts of a text would otherwise be matched with earlier ones instead of the
dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import calibrated, label_weights, labelled_texts

PIECE = 2048
#: Length of the segments that a dictionary is put together from.
SEGMENT = 200
LEVEL = 3


def pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8")
    return [data[k:k + PIECE] for k in range(0, len(data), PIECE)]


class QualityModel:
    """Dictionaries of good and bad text with the curve that turns their difference into a score."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, offset: float = 0.0):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def difference(self, text: str) -> float:
        """(size with the bad dictionary - size with the good one) / size; 0 for an empty text."""
        if self._compressors is None:
            self._compressors = []
            for raw in (self.good, self.bad):
                known = zstandard.ZstdCompressionDict(raw)
                known.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        parts = pieces(text)
        good, bad = (sum(len(c.compress(p)) for p in parts) for c in self._compressors)
        return (bad - good) / sum(map(len, parts)) if parts else 0.0

    def score(self, text: str) -> float:
        """The estimated probability that a text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def dictionary(texts: list[str], size: int) -> bytes:
    """A Zstandard dictionary of about ``size`` bytes, or the texts themselves if they are too few."""
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        return zstandard.train_dictionary(size, samples, k=SEGMENT, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b"\n" * 8


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 3000, size: int = 112_640) -> QualityModel:
    """Fit to ``labels`` (doc_id, quality 0 or 1) of ``docs``, using about ``per_label`` texts of each label.

    Two thirds of these texts make the dictionaries, the others fit the curve.
    Without texts of both labels every text scores the share of good labels.
    """
    texts, values, counts = labelled_texts(docs, labels, "quality", per_label)
    values = np.array(values)
    part = np.arange(len(texts)) % 3
    chosen = lambda label: [t for t, v, p in zip(texts, values, part) if v == label and p]
    model = QualityModel(dictionary(chosen(1), size), dictionary(chosen(0), size))
    test = part == 0
    if len(set(values[test].tolist())) < 2:
        share = np.clip(counts.get(1, 0) / max(1, sum(counts.values())), 0.01, 0.99) if counts else 0.5
        model.slope, model.offset = 0.0, float(np.log(share / (1 - share)))
        return model
    found = np.array([model.difference(t) for t, p in zip(texts, part) if p == 0])
    model.slope, model.offset = calibrated(found, values[test], label_weights(values[test], counts))
    return model


def quality(spark: SparkSession, text: Column, model: QualityModel) -> Column:
    """The score (0 to 1) of a text column; a null or empty text has difference 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t or "") for t in texts], dtype=float)

    return run(text)
