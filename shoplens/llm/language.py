"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a classifier over letter
trigrams tells the languages with a 1 there from those with a 0.  Decoding
compares the answers with every codeword: a bit costs the more, the more
clearly its classifier contradicts the codeword, and counts in proportion to how often
that classifier was right on the language.  The nearest codeword wins, and two
that are nearly as near mark the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import in_batches, labelled_texts

TABLE_BITS = 18
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """The lower-case letter of every character below 65,536; 0 for what isn't a letter."""
    lower = (chr(i).lower() if chr(i).isalpha() else "\0" for i in range(1 << 16))
    return np.array([ord(c[0]) for c in lower], np.uint32)


#: Letters looked up at a time, so that a very long text needs no more memory than others.
PIECE = 1_000_000


def codewords(count: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``count`` languages.

    Up to seven languages get every way to divide them into two groups; more
    get columns drawn from a fixed seed, about ten times log2 of their number.
    """
    if count < 2:
        return np.ones((count, 1))
    if count <= 7:
        splits = np.arange(1, 1 << (count - 1))
        return np.where(splits[None, :] >> np.arange(count)[:, None] & 1, 1.0, -1.0)
    drawn = np.random.default_rng(7).integers(0, 2, (count, 4 * int(10 * np.log2(count)))) * 2.0 - 1
    drawn = drawn[:, np.abs(drawn.sum(axis=0)) < count]  # a column must divide the languages
    return drawn[:, :int(10 * np.log2(count)) + 1]


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, trust: np.ndarray, letters: np.ndarray):
        self.languages, self.weights, self.trust, self.letters = languages, weights, trust, letters
        self.codes = codewords(len(languages))

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The answer of every classifier (the sign is the bit) and the number of trigrams, by text."""
        slots, edges = trigrams(texts, self.letters)
        sums = np.zeros((len(texts), self.weights.shape[1]), self.weights.dtype)
        for start in range(0, len(slots), PIECE):  # each takes a row of weights per letter
            own = slots[start:start + PIECE]
            first, last = np.searchsorted(edges, start, side="right") - 1, np.searchsorted(edges, start + len(own))
            sums[first:last] += np.add.reduceat(self.weights[own], np.maximum(edges[first:last] - start, 0), axis=0)
        counts = np.add.reduceat((slots > 0).astype(np.int64), edges[:-1])
        return sums / np.sqrt(np.maximum(counts, 1))[:, None], counts

    def distances(self, answers: np.ndarray) -> np.ndarray:
        """The weighted loss of every codeword (columns) for every text (rows)."""
        loss = np.logaddexp(0, -answers[:, None, :] * self.codes[None])
        return (loss * self.trust[None]).sum(axis=2)

    def predict(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        """(language, score, ambiguous); ``und`` for texts without a letter."""
        if not self.languages:
            return [(UNKNOWN, 0.0, False)] * len(texts)
        answers, counts = self.bits(texts)
        far = self.distances(answers)
        chance = np.exp(far.min(axis=1, keepdims=True) - far)
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        second = np.sort(chance, axis=1)[:, -2] if chance.shape[1] > 1 else np.zeros(len(texts))
        return [(self.languages[b], float(row[b]), bool(row[b] < 2 * s)) if n or any(map(str.isalpha, t)) else (UNKNOWN, 0.0, False)
                for t, b, row, s, n in zip(texts, best, chance, second, counts)]


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all letter trigrams (0: none there) and where each text's begin."""
    edges = np.concatenate(([0], np.cumsum([len(t) + 3 for t in texts])))
    codes = np.frombuffer(("\n\n" + "\n\n\n".join(texts) + "\n\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letters[np.minimum(codes, 0xFFFF)]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = (a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA77) + c
    slots = (mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - TABLE_BITS)
    return np.where(b > 0, slots | np.uint32(1), np.uint32(0))[:edges[-1]], edges


def fit(docs: DataFrame, labels: DataFrame, per_language: int = 1500) -> LanguageModel:
    """Learn the languages of ``labels`` (doc_id, lang), from about ``per_language`` texts of each."""
    texts, values, _ = labelled_texts(docs, labels, "lang", per_language)
    letters, languages = letter_table(), sorted(set(values))
    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    number = {language: k for k, language in enumerate(languages)}
    for language in languages:
        for batch in in_batches(t for t, v in zip(texts, values) if v == language):
            counts[number[language]] += np.bincount(trigrams(batch, letters)[0], minlength=1 << TABLE_BITS)
    counts[:, 0] = 0
    share = (counts + 0.05) / (counts.sum(axis=1, keepdims=True) + 0.05 * counts.shape[1])
    codes = codewords(len(languages))
    weights = np.zeros((1 << TABLE_BITS, codes.shape[1]), np.float32)
    if len(languages) > 1:
        for bit, code in enumerate(codes.T):
            weights[:, bit] = np.log(share[code > 0].mean(axis=0) / share[code < 0].mean(axis=0))
    weights[0] = 0
    model = LanguageModel(languages, weights, np.ones(codes.shape), letters)
    right, seen = np.zeros(codes.shape), np.full((len(languages), 1), 1e-9)
    rows = np.array([number[v] for v in values], int)
    done = 0
    for batch in in_batches(texts):
        own = rows[done:done + len(batch)]
        done += len(batch)
        np.add.at(right, own, model.bits(batch)[0] * codes[own] > 0)
        np.add.at(seen, own, 1)
    model.trust = right / seen
    model.trust /= np.maximum(model.trust.mean(axis=1, keepdims=True), 1e-9)
    return model


def language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """The language of a text column as a struct: lang_pred, score (0 to 1), ambiguous."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for batch in in_batches(texts) for row in shared.value.predict(batch)]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return run(text)
