"""Find credentials in texts and confirm encoded ones by their structure.

Three plain patterns report assignments (``password = ...``), access key ids
and long hex strings. Beyond them, every base64 or hex run that is long enough
for a secret is decoded and reported only if the bytes parse: a DER private key
whose nested lengths all fit, an OpenSSH key container, a signed token whose
header names an algorithm, or text that itself holds a secret, encoded again or not.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession

from trajlake.llm.common import map_texts, read_corpus

#: Span kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token", "encoded_secret")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# In JSON and source strings, line ends are written as backslash-n, slashes may have a backslash and "=" may be \u003d.
ESCAPE = r"\\++(?:[nrt]|u00(?:0[AaDd]|3[Dd]))?+"
ESCAPES = re.compile(ESCAPE)
PEM = re.compile(rf"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|{ESCAPE})++)-----END \1PRIVATE KEY-----")
# Only the first "eyJ" of a run can begin a token; encoded lists of objects repeat it many times.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))([A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)")
# The shortest secret that is reported, "token=" and eight characters, has 14 bytes: 19 base64 or 28 hex digits.
# The letter of an escaped line end before a run is no part of it.
BASE64_RUN = re.compile(r"(?:(?<=\\)[nrt])?+([A-Za-z0-9+/_-]{19,}={0,2})")
HEX_RUN = re.compile(r"([0-9A-Fa-f]{28,})")

#: How often a secret may be encoded over.
MAX_DEPTH = 3

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30


def decode_base64(run: str) -> bytes | None:
    """The bytes of a base64 run in either alphabet, padded or not; None if it has none."""
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) items that fill ``data`` exactly, or None if a length does not fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_private_key(data: bytes) -> bool:
    """A sequence of a version number and an RSA modulus, a wrapped key or a curve key."""
    outer = der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_items(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != INTEGER or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner]
    if len(inner) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[1] == SEQUENCE and tags[2] == OCTETS:
        return bool(der_items(inner[1][1]))
    return tags[1] == OCTETS and tags[2] in (0xA0, 0xA1) and bool(der_items(inner[2][1]))


def is_openssh_private_key(data: bytes) -> bool:
    """The container's magic, then cipher, key derivation and options, each with a length that fits."""
    magic = b"openssh-key-v1\x00"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):
        size = int.from_bytes(data[at : at + 4], "big")
        at += 4 + size
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_signed_token(run: str) -> bool:
    """Header and claims both decode to JSON objects, and the header names an algorithm."""
    parts = [decode_base64(p) for p in run.split(".")[:2]]
    try:
        header, claims = (json.loads(p or b"") for p in parts)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def what_it_holds(data: bytes | None, depth: int = 1) -> str | None:
    """The kind of secret that decoded bytes hold, if any; text is searched for encoded secrets to the given depth."""
    if not data:
        return None
    if is_der_private_key(data) or is_openssh_private_key(data):
        return "private_key"
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return "encoded_secret" if base_spans(text, hex_too=False) or confirmed_spans(text, depth) else None


def base_spans(text: str, hex_too: bool = True) -> list[tuple[int, str, int]]:
    spans = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    if hex_too:
        spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return spans


def confirmed_spans(text: str, depth: int = MAX_DEPTH) -> list[tuple[int, str, int]]:
    """Encoded secrets whose decoded bytes parse; overlapping candidates report once.

    At depth 0, keys and tokens are confirmed but nothing else is decoded.
    """
    spans = []
    if "PRIVATE KEY-----" in text:
        spans += [(m.start(), "private_key", m.end()) for m in PEM.finditer(text) if what_it_holds(decode_base64(ESCAPES.sub("", m[2]))) == "private_key"]
    if "eyJ" in text:
        spans += [(m.start(1), "signed_token", m.end(1)) for m in SIGNED.finditer(text) if is_signed_token(m[1])]
    if not depth:
        return spans
    taken = [(s, e) for s, _, e in spans]
    for pattern, decode in ((HEX_RUN, lambda run: bytes.fromhex(run[: len(run) // 2 * 2])), (BASE64_RUN, decode_base64)):
        for m in pattern.finditer(text):
            start, end = m.span(1)
            if not any(s < end and start < e for s, e in taken) and (kind := what_it_holds(decode(m[1]), depth - 1)):
                spans.append((start, kind, end))
                taken.append((start, end))
    return spans


def listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for s, k, e in sorted(spans, key=lambda x: (x[0], KINDS.index(x[1]))))


def scan(texts: list[str | None]):
    rows = []
    for text in texts:
        base = base_spans(text or "")
        kinds = [k for _, k, _ in base]
        digest = hashlib.sha256(listed(base).encode()).hexdigest()
        more = confirmed_spans(text or "")
        rows.append((*(kinds.count(k) for k in KINDS[:3]), digest, listed(base + more), len(more)))
    return list(zip(*rows))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secret spans of every text, in code points with an exclusive end.

    A null or empty text has no spans. Repeated rows each get their result;
    other columns are ignored. ``n_confirmed`` counts the spans found by
    decoding.
    """
    return map_texts(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long", scan)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, one row per document."""
    return find_secrets(read_corpus(spark, folder, "documents"))
