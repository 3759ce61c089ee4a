"""Toxic spans by a linear-chain conditional random field.

Every token of a text is clean or toxic.  The field weighs the token itself,
its first letters and the state of its left neighbour; the forward-backward
algorithm gives each token's probability of being toxic.  Tokens of 0.5 or more
form the reported spans, and the sum of their squares over all tokens, put
through a logistic curve, is the document's score.

Labels only say which documents are toxic.  Tokens are labelled from them: a
token in a toxic document is toxic if it, or its beginning, follows far more
different words in toxic documents than in clean ones.  Counting the words
before it, not documents, keeps copies of one document from making all of its
words suspicious.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import calibrated, in_batches, label_weights, labelled_texts

TABLE_BITS = 22
#: Besides the whole token, its first letters are features; they count less, so that they
#: decide only where a whole token is unknown.
PREFIXES = (4, 5)
STRENGTHS = (1.0, 0.4, 0.4)
#: Rarer features get no weight.
LEAST_COUNT = 5
#: Tokens whose states are followed one after the other; blocks of this length are handled side by side.
BLOCK = 128
PRIME = np.uint64(0x100000001B3)


@lru_cache(1)
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For characters below 65,536: their lower case, and whether they belong to words."""
    lower = [chr(i).lower() for i in range(1 << 16)]
    return (np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], np.uint64),
            np.array([chr(i).isalnum() for i in range(1 << 16)]))


@lru_cache(4)
def powers(base: int, bits: int) -> np.ndarray:
    """Powers 0 to 2**bits - 1 of ``base``, modulo 2**64."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class Tokens:
    """Words of several texts: offsets, the text they are in, and their features."""

    def __init__(self, texts: list[str]):
        lower, wordlike = character_tables()
        codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.minimum(codes, 0xFFFF)
        edges = np.flatnonzero(np.diff(wordlike[codes], prepend=False))
        start, end = edges[::2], edges[1::2]
        first = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.count = np.diff(np.searchsorted(start, first))
        self.text = np.repeat(np.arange(len(texts)), self.count)
        self.start, self.end = start - first[self.text], end - first[self.text]
        # Sums of character times power give the hash of any stretch by one subtraction.
        bits = max(10, int(len(codes)).bit_length())
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((lower[codes] + np.uint64(1)) * powers(int(PRIME), bits)[:len(codes)], out=sums[1:])
        back = powers(pow(int(PRIME), -1, 1 << 64), bits)[start]
        hashes = [(sums[end] - sums[start]) * back]
        hashes += [(sums[np.minimum(start + n, end)] - sums[start]) * back * np.uint64(2 * n + 1) for n in PREFIXES]
        self.hashes = np.stack(hashes)
        self.slots = ((self.hashes ^ (self.hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        self.slots = self.slots.astype(np.int32)


class Field:
    """Weights of a field with two states; clean tokens have emission 0."""

    def __init__(self):
        self.weights = np.zeros(1 << TABLE_BITS, np.float32)
        self.bias = -4.0
        self.moves = np.array([[0.0, 0.0], [0.0, 0.0]])  # log weight of going from a state (row) to the next
        self.slope, self.offset = 1.0, 0.0

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Each token's probability of being toxic, and the expected moves between states.

        Texts are cut into blocks of equal length.  First all blocks are
        passed at once from either state, then the states at their borders are
        found text by text, and then all blocks are passed again from these.
        """
        if not len(tokens.text):
            return np.zeros(0), np.zeros((2, 2))
        emission = np.exp(np.clip(self.bias + sum(self.weights[own] * s for own, s in zip(tokens.slots, STRENGTHS)), -30, 30))
        blocks = -(-tokens.count // BLOCK)
        first = np.cumsum(blocks) - blocks
        inside = np.arange(len(tokens.text)) - np.repeat(np.cumsum(tokens.count) - tokens.count, tokens.count)
        place = inside % BLOCK, first[tokens.text] + inside // BLOCK
        toxic = np.ones((BLOCK, blocks.sum()))
        used = np.zeros(toxic.shape, bool)
        toxic[place], used[place] = emission, True
        go = np.exp(self.moves)

        def forward(clean, bad, keep=None):
            for k in range(BLOCK):
                new = clean * go[0, 0] + bad * go[1, 0], (clean * go[0, 1] + bad * go[1, 1]) * toxic[k]
                scale = (new[0] + new[1]).reshape(-1, toxic.shape[1]).max(axis=0)
                clean, bad = (np.where(used[k], x / scale, old) for x, old in zip(new, (clean, bad)))
                if keep is not None:
                    keep[k] = clean, bad
            return clean, bad

        one = np.ones(toxic.shape[1])
        through = np.stack(forward(np.stack([one, 0 * one]), np.stack([0 * one, one])), axis=1)  # from, to, block
        enter, leave = np.zeros((2, toxic.shape[1])), np.ones((2, toxic.shape[1]))
        enter[0, first[blocks > 0]] = 1
        for k in range(1, blocks.max()):
            at = first[blocks > k] + k
            state = (enter[:, None, at - 1] * through[:, :, at - 1]).sum(axis=0)
            enter[:, at] = state / state.sum(axis=0)
        for k in range(blocks.max() - 1, 0, -1):
            at = first[blocks > k] + k
            state = (through[:, :, at] * leave[None, :, at]).sum(axis=1)
            leave[:, at - 1] = state / state.sum(axis=0)

        ahead = np.empty((BLOCK, 2, toxic.shape[1]))
        forward(enter[0], enter[1], ahead)
        chance, expected = np.zeros(toxic.shape), np.zeros((2, 2))
        clean, bad = leave
        for k in range(BLOCK - 1, -1, -1):
            before = ahead[k - 1] if k else enter
            paths = before[:, None] * go[:, :, None] * np.stack([clean, toxic[k] * bad])[None]
            paths = np.where(used[k], paths / paths.sum(axis=(0, 1)), 0.0)
            expected += paths.sum(axis=2)
            chance[k] = paths[:, 1].sum(axis=0)
            new = go[:, 0, None] * clean + go[:, 1, None] * toxic[k] * bad
            clean, bad = np.where(used[k], new / new.sum(axis=0), (clean, bad))
        return chance[place], expected

    def learn(self, batches: list[Tokens], truth: list[np.ndarray], steps: int) -> None:
        """Raise the likelihood of the true states by ``steps`` Adam steps over all batches."""
        total = sum(map(len, truth))
        observed = np.zeros((2, 2))
        for tokens, states in zip(batches, truth):
            previous = np.where(np.diff(tokens.text, prepend=-1) == 0, np.roll(states, 1), 0)
            observed += np.bincount(previous * 2 + states, minlength=4).reshape(2, 2)
        # Features that occur often enough are numbered without gaps meanwhile; all others share the last number.
        table = self.weights
        counts = np.zeros(len(table), np.int32)
        for tokens in batches:
            found, times = np.unique(tokens.slots, return_counts=True)
            counts[found] += times
        present = np.flatnonzero(counts >= LEAST_COUNT)
        size = len(present)
        number = np.full(len(table), size, np.int32)
        number[present] = np.arange(size)
        hashed = [tokens.slots for tokens in batches]
        for tokens in batches:
            tokens.slots = number[tokens.slots]
        self.weights = np.zeros(size + 1, np.float32)
        mean, square = np.zeros(size + 5), np.zeros(size + 5)
        for step in range(1, steps + 1):
            slope = np.zeros(size + 5)
            slope[:size] -= 1e-3 * self.weights[:size]
            slope[size + 1:] += observed.ravel()
            for tokens, states in zip(batches, truth):
                chance, expected = self.marginals(tokens)
                rest = states - chance
                for slots, strength in zip(tokens.slots, STRENGTHS):
                    slope[:size] += np.bincount(slots, rest * strength, minlength=size + 1)[:size]
                slope[size] += rest.sum()
                slope[size + 1:] -= expected.ravel()
            slope[size:] /= total ** 0.5
            mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope ** 2
            change = 0.5 * (mean / (1 - 0.8 ** step)) / (np.sqrt(square / (1 - 0.95 ** step)) + 1e-2)
            self.weights[:size] += change[:size].astype(np.float32)
            self.bias += change[size]
            self.moves += 0.2 * change[size + 1:].reshape(2, 2)
        for tokens, slots in zip(batches, hashed):
            tokens.slots = slots
        table[present] = self.weights[:size]
        self.weights = table

    def evidence(self, tokens: Tokens, chance: np.ndarray) -> np.ndarray:
        """The logarithm of the summed squares of each text's token probabilities.

        Squares keep the many barely suspicious tokens of a long text from adding up.
        """
        return np.log(np.bincount(tokens.text, chance ** 2, minlength=len(tokens.count)) + 1e-3)

    def judge(self, texts: list[str]) -> list[tuple[float, list[dict]]]:
        """(score, spans) of each text; a span has start and end in code points, end exclusive."""
        tokens = Tokens(texts)
        chance, _ = self.marginals(tokens)
        score = 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(tokens, chance) + self.offset, -30, 30)))
        spans = [[] for _ in texts]
        for k in np.flatnonzero(chance >= 0.5).tolist():
            own = spans[tokens.text[k]]
            if own and k and chance[k - 1] >= 0.5 and tokens.text[k - 1] == tokens.text[k]:
                own[-1]["end"] = int(tokens.end[k])
            else:
                own.append({"start": int(tokens.start[k]), "end": int(tokens.end[k])})
        return list(zip(score.tolist(), spans))


def token_states(batches: list[Tokens], toxic: list[np.ndarray]) -> list[np.ndarray]:
    """1 for the tokens of toxic texts that are typical of these, by a log-likelihood test."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for value in (0, 1):
        chosen = [label[tokens.text] == value for tokens, label in zip(batches, toxic)]
        before = np.concatenate([np.where(np.diff(t.text, prepend=-1) == 0, np.roll(t.hashes[0], 1), np.uint64(0))[own]
                                 for t, own in zip(batches, chosen)])
        for kind in range(len(STRENGTHS)):
            slots = np.concatenate([t.slots[kind, own] for t, own in zip(batches, chosen)])
            _, first = np.unique((before * np.uint64(0xC2B2AE3D27D4EB4F)) ^ slots.astype(np.uint64), return_index=True)
            np.add.at(counts[value], slots[first], 1)
    present = np.flatnonzero(counts[0] + counts[1])
    clean, bad = (c[present] for c in counts)
    all_clean, all_bad = max(clean.sum(), 1), max(bad.sum(), 1)
    rate = (clean + bad) / (all_clean + all_bad)
    with np.errstate(divide="ignore", invalid="ignore"):
        test = 2 * (np.where(bad > 0, bad * np.log(bad / (rate * all_bad)), 0) + np.where(clean > 0, clean * np.log(clean / (rate * all_clean)), 0))
    typical = np.zeros(1 << TABLE_BITS, bool)
    typical[present] = (test > 2 * np.log(max(len(present), 1)) + 10) & (bad / all_bad > 10 * (clean + 0.5) / all_clean)
    return [typical[tokens.slots].any(axis=0) & (label[tokens.text] == 1) for tokens, label in zip(batches, toxic)]


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, steps: int = 30) -> Field:
    """Fit to ``labels`` (doc_id, toxic 0 or 1) of ``docs``, using about ``per_label`` texts of each label.

    Without texts of both labels every text scores the share of toxic labels.
    """
    texts, values, counts = labelled_texts(docs, labels, "toxic", per_label)
    field = Field()
    if len(set(values)) < 2:
        share = np.clip(counts.get(1, 0) / max(1, sum(counts.values())), 0.01, 0.99)
        field.slope, field.offset = 0.0, float(np.log(share / (1 - share)))
        return field
    values, batches, toxic, done = np.array(values), [], [], 0
    for batch in in_batches(texts):
        batches.append(Tokens(batch))
        toxic.append(values[done:done + len(batch)])
        done += len(batch)
    states = [s.astype(int) for s in token_states(batches, toxic)]
    for tokens in batches:
        del tokens.hashes, tokens.start, tokens.end  # large, and no longer needed
    field.learn(batches, states, steps)
    found = np.concatenate([field.evidence(t, field.marginals(t)[0]) for t in batches])
    field.slope, field.offset = calibrated(found, values, label_weights(values, counts))
    return field


def toxicity(spark: SparkSession, text: Column, field: Field) -> Column:
    """The toxicity of a text column (null as empty), as a struct: score (0 to 1) and spans."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [row for batch in in_batches(texts) for row in shared.value.judge(batch)]
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return run(text)
