"""Secrets in text: patterns, and encoded keys confirmed by their structure.

Runs of base64 or hexadecimal characters are decoded and reported only if what
they hold has the structure of a secret key: nested DER values whose lengths
add up, a private key file of OpenSSH, or a signed token whose header is JSON
with an algorithm.  Public keys and certificates are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
NAMES = ("passw", "secret", "token", "api")  # one is in every match of ASSIGNED
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
SIGNED = re.compile(r"[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
#: Line breaks, also as written inside quoted strings, and the indentation after them.
BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
#: Encoded text, which may go on over several lines.  The n of a written line break before it isn't part of it.
ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_\\-])|(?<=\\)(?!n)|(?<=\\n))([A-Za-z0-9+/_-]{24,}={0,2})"
                     rf"(?:(?:{BREAK.pattern}[A-Za-z0-9+/]+)+={{0,2}})?")
ENCODED_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){16,}(?![0-9A-Fa-f])")
KINDS = ("assign", "access", "hex", "signed", "der", "ssh")
#: Object identifiers of encryption by password (PKCS 5 and PKCS 12), without their last numbers.
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of the plain patterns; offsets in code points, end exclusive."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


def unbase64(text: str) -> bytes:
    """The bytes of either base64 alphabet, with or without padding; none if it isn't base64."""
    text = BREAK.sub("", text).replace("=", "").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of DER values that fill ``data`` exactly; None if they don't."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 128:
            more = size - 128
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        values.append((tag, data[at:at + size]))
        at += size
    return values


def is_der_key(data: bytes) -> bool:
    """A sequence that holds a version number, and then numbers, or an algorithm and a key, or a key.

    An encrypted key has no version number, but names how a password encrypted it.
    """
    if len(data) < 16 or data[0] != 0x30:
        return False
    whole = der_values(data)
    if whole is None or len(whole) != 1:
        return False
    parts = der_values(whole[0][1])
    if parts and [tag for tag, _ in parts] == [0x30, 4]:
        method = der_values(parts[0][1])
        return bool(method) and method[0][0] == 6 and method[0][1].startswith(BY_PASSWORD)
    if not parts or parts[0][0] != 2 or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts[1:]]
    if len(tags) >= 5 and set(tags) == {2}:  # RSA and DSA: only numbers
        return True
    if tags[:2] == [0x30, 4]:  # PKCS 8: algorithm, then the key
        algorithm = der_values(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    return tags[:1] == [4] and len(parts[1][1]) >= 16  # elliptic curve


def is_ssh_key(data: bytes) -> bool:
    """A private key file of OpenSSH: after its name, three fields with their lengths in front, and the keys."""
    name, at = b"openssh-key-v1\0", 15
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return data.startswith(name) and at < len(data)


def is_signed_token(text: str) -> bool:
    """Three parts of which the first two are JSON objects, the first naming an algorithm."""
    head, body = text.split(".")[:2]
    try:
        head, body = json.loads(unbase64(head)), json.loads(unbase64(body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def key_ends(text: str, match: re.Match) -> list[int]:
    """Where a key at the start of a match of ``ENCODED`` may end, likeliest first; text may follow it.

    Only the last line of a key is shorter than the one before.
    """
    start, width, full = match.start(), 0, match.end(1)
    for stop, after in [*(line.span() for line in BREAK.finditer(text, match.end(1), match.end())), (match.end(), 0)]:
        if stop - start < width:
            break
        start, width, full = after, stop - start, stop
    ends = (full, stop) if full == match.end(1) else (stop, full)
    return list(dict.fromkeys((*ends, match.end(), match.end(1))))


def confirmed_spans(text: str) -> list[Span]:
    """(start, end, kind) of encoded keys and signed tokens whose structure holds."""
    found = []
    if "eyJ" in text or "ey" in text and "." in text:
        found += [(m.start(), m.end(), "signed") for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    for m in ENCODED.finditer(text):
        found += [(m.start(), end, kind) for end in key_ends(text, m) if (kind := key_kind(unbase64(text[m.start():end])))][:1]
    for m in ENCODED_HEX.finditer(text):
        if kind := key_kind(bytes.fromhex(m[0])):
            found.append((m.start(), m.end(), kind))
    return found


def key_kind(data: bytes) -> str | None:
    return "der" if is_der_key(data) else "ssh" if is_ssh_key(data) else None


def joined(spans: list[Span]) -> str:
    """kind:start:end by start, then in the order of ``KINDS``, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def secrets(text: Column) -> Column:
    """Spans of secrets in a text column (null as empty), as a struct of ``base`` and ``all``."""
    @F.pandas_udf("base string, all string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                base = base_spans(value or "")
                rows.append((joined(base), joined(base + confirmed_spans(value or ""))))
            yield pd.DataFrame(rows, columns=["base", "all"])

    return run(text)
