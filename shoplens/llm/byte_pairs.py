"""Byte-pair encoding with exact merges in linear time, and decoding by offsets.

The vocabulary is read from a ``tokenizers`` JSON file of a byte-level model.
One pass of an Aho-Corasick automaton over a word finds the longest token that
starts at each byte.  The encoder takes these from left to right; a token is
accepted only if byte-pair merging would leave it and its left neighbour apart,
which a table of pairs remembers.  Where no token fits, it steps back to the
next shorter token.  The result is that of applying the merges by rank.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .common import in_batches

#: How byte-level vocabularies of this family cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose ids, and pairs of tokens whose border, a worker remembers before it starts afresh.
REMEMBERED_WORDS, REMEMBERED_PAIRS = 400_000, 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encodes and decodes texts; built on the driver, its tables are shared by all tasks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        latin = lambda token: bytes(letters[c] for c in token).decode("latin-1")
        vocab = {latin(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in vocab.items():
            self.tokens[i] = token.encode("latin-1")
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.vocab = vocab
        self.merges = {}
        self.parts = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(latin, pair.split(" ") if isinstance(pair, str) else pair)
            pair = vocab[left], vocab[right]
            self.merges[pair] = rank
            self.parts.setdefault(vocab[left + right], (rank, *pair))
        self._ready = False

    def __getstate__(self):
        kept = ("special", "tokens", "vocab", "merges", "parts")
        return {k: getattr(self, k) for k in kept} | {"_ready": False}

    def prepare(self) -> BytePairCodec:
        """Build what a worker needs once: automaton, prefixes, offsets and caches."""
        if self._ready:
            return self
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.length = [len(t) for t in self.tokens]
        self.shorter: dict[int, int | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)
        self.pattern = regex.compile(WORDS)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.bytes = _Spans(self.tokens)
        self.digits = _Spans([b"%d," % i for i in range(len(self.tokens))])
        self._ready = True
        return self

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that starts ``token`` and is shorter."""
        if token not in self.shorter:
            text = self.tokens[token].decode("latin-1")
            ends = (self.vocab.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[token] = next((t for t in ends if t is not None), None)
        return self.shorter[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens by rank gives just these two tokens.

        Undoes the merges of both tokens, latest first.  If at some point the
        two pieces at the border have a merge of their own that comes before
        the merges still to be made on either side, it would have crossed the
        border.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        a, b, result = left, right, True
        a_from = b_from = float("inf")  # rank of the merge that takes the piece away from the border
        while True:
            crossing = self.merges.get((a, b))
            # Of equal ranks the left-most pair merges first: a crossing merge beats one on the right.
            if crossing is not None and crossing < a_from and crossing <= b_from:
                result = False
                break
            made_a, made_b = self.parts.get(a), self.parts.get(b)
            if made_a is None and made_b is None:
                break
            if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                a_from, a = made_a[0], made_a[2]
            else:
                b_from, b = made_b[0], made_b[1]
        self.apart[left, right] = result
        return result

    def encode_word(self, word: str) -> list[int]:
        text = word.encode("utf-8").decode("latin-1")
        whole = self.vocab.get(text)
        if whole is not None:
            return [whole]
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, (size, token) in self.automaton.iter(text):
            longest[end - size + 1] = token  # later ends are longer
        done, at, dead = [], 0, set()
        token = longest[0]
        while token is not None:
            end = at + self.length[token]
            if end not in dead and (not done or self._stay_apart(done[-1], token)):
                done.append(token)
                at, token = end, longest[end]
                continue
            token = self._next_shorter(token)
            if token is None:  # nothing fits here: take the last token back
                dead.add(at)
                token = done.pop()
                at -= self.length[token]
        return done

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; the names of special tokens become their ids."""
        self.prepare()
        parts = self.cut.split(text) if self.cut else [text]
        found = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(np.uint32(self.special[part]).tobytes())
            else:
                found += map(self.words.__getitem__, self.pattern.findall(part))
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        return np.frombuffer(b"".join(found), np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.prepare().bytes.join(ids).decode("utf-8", "replace")


class _Words(dict):
    """Ids of a word as bytes, encoded when first asked for."""

    def __init__(self, codec: BytePairCodec):
        super().__init__()
        self.codec = codec

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.codec.encode_word(word), np.uint32).tobytes()
        return ids


class _Spans:
    """Byte strings laid end to end with a table of their offsets."""

    def __init__(self, items: list[bytes]):
        self.blob = np.frombuffer(b"".join(items), np.uint8)
        self.size = np.array([len(x) for x in items], np.int64)
        self.start = np.cumsum(self.size) - self.size

    def join(self, ids: np.ndarray, step: int = 500_000) -> bytes:
        parts = []
        for k in range(0, len(ids), step):
            some = ids[k:k + step]
            size = self.size[some]
            before = np.cumsum(size) - size
            parts.append(self.blob[np.repeat(self.start[some] - before, size) + np.arange(size.sum())].tobytes())
        return b"".join(parts)


def encoded(spark: SparkSession, text: Column, path: str) -> Column:
    """Encode and decode a text column (null as empty) with the vocabulary file ``path``.

    Gives a struct: token_ids array<int>, n_tokens, ids_sha256 (of the decimal
    ids joined by commas) and decoded_sha256 (of the decoded text in UTF-8).
    """
    shared = spark.sparkContext.broadcast(BytePairCodec(path))

    @F.pandas_udf("token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value.prepare()
        for texts in (part for batch in batches for part in in_batches(batch)):
            rows = []
            for value in texts:
                ids = codec.encode(value)
                digest = hashlib.sha256(codec.digits.join(ids)[:-1]).hexdigest()
                back = hashlib.sha256(codec.decode(ids).encode("utf-8")).hexdigest()
                rows.append((ids.astype(np.int32), len(ids), digest, back))
            yield pd.DataFrame(rows, columns=["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run(text)
