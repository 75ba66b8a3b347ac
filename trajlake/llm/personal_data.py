"""Find personal data in texts, plain or disguised.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found
in the text as it stands. Then transducers rewrite disguises (look-alike and
full-width characters, invisible characters, ``name [at] host [dot] org``,
spelled digits) into the plain form while keeping, for every rewritten piece,
where it came from; identifiers found in the rewritten text are reported at
their place in the source.
"""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession

from trajlake.llm.common import map_texts, read_corpus
from trajlake.llm.domain_endings import TOP_LEVEL_DOMAINS

#: Span kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")

MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A digit that follows no digit, then the rest of its run: no search restarts inside a run.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Cyrillic and Greek letters drawn like Latin ones, and the Latin letters they imitate.
LOOKALIKES = dict(
    zip(
        "аеорсухіјѕһԁԛԝАВЕКМНОРСТХІЈЅοαινκρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
        "aeopcyxijshdqwABEKMHOPCTXIJSoaivkpuABEZHIKMNOPTYX",
        strict=True,
    )
)
INVISIBLE = "­​‌‍⁠﻿"
HYPHENS, SPACES = "‐‑‒–—−", "    　"


def plain_characters() -> dict[int, str]:
    """Every character that stands for one ASCII character, by Unicode's own data and the lists above."""
    table = {ord(a): b for a, b in LOOKALIKES.items()} | {ord(c): "-" for c in HYPHENS} | {ord(c): " " for c in SPACES}
    for code in range(0x80, sys.maxunicode + 1):
        c = chr(code)
        if unicodedata.category(c) == "Nd":
            table[code] = str(unicodedata.decimal(c))
        elif unicodedata.decomposition(c).startswith(("<wide>", "<font>", "<small>")):
            plain = unicodedata.normalize("NFKC", c)
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table


PLAIN = plain_characters()


def ranges(codes: list[int]) -> str:
    """A regular-expression class body for sorted code points."""
    out, first = [], codes[0]
    for a, b in zip(codes, [*codes[1:], None]):
        if b != a + 1:
            out.append(f"{re.escape(chr(first))}-{re.escape(chr(a))}")
            first = b
    return "".join(out)


DISGUISED = re.compile(f"[{ranges(sorted(PLAIN))}]")
HIDDEN = re.compile(f"[{INVISIBLE}]+")

AT, DOT = "at|arroba|arobase", "dot|punkt|punto|point"
BRACKETED = re.compile(rf"[\[({{<]\s*+(?:({AT}|@)|({DOT}|\.))\s*+[\])}}>]\s*", re.IGNORECASE)
#: Endings that make "name at host dot ending" an address wherever it stands.
ENDINGS = "com|org|net|edu|gov|info|biz|io|co|dev|app|de|fr|es|nl|uk|us|eu|ch|ca|au"
OTHER_ENDINGS = "|".join(sorted(set(TOP_LEVEL_DOMAINS) - set(ENDINGS.split("|")), key=len, reverse=True))
#: Endings that are common words: the name or host has to show that it is no prose.
WORD_ENDINGS = frozenset("am as at be by do got here how in is it la like ma me my new no now one pm so to you".split())
#: "At this point AI ..." is prose, whatever the ending.
POINTERS = frozenset("a any each every no one some that the this what which".split())
SPOKEN_HOST = rf"[A-Za-z0-9-]++(?:\s++(?:{DOT})\s++[A-Za-z0-9-]++)*\s++(?:{DOT})\s++"
SPOKEN_MAIL = re.compile(
    rf"(?<=[A-Za-z0-9])\s++({AT})\s++(?:(?={SPOKEN_HOST}(?:{ENDINGS})\b)|(?=({SPOKEN_HOST})({OTHER_ENDINGS})\b))", re.IGNORECASE
)
SPOKEN_DOT = re.compile(rf"([A-Za-z0-9_-]++)(\s++(?:{DOT})\s++)(?=[A-Za-z0-9])", re.IGNORECASE)
DOT_IN_NUMBER = re.compile(rf"(?<=[0-9])\s++(?:{DOT})\s++(?=[0-9])", re.IGNORECASE)
DOT_BEFORE = re.compile(rf"\s++(?:{DOT})\s++(?=[A-Za-z0-9_-]+\Z)", re.IGNORECASE)
# "jane.doe at example.org": only a name with a dot, underscore, plus or digit inside is no prose.
HALF_SPOKEN = re.compile(rf"(?<=\S)\s++(?:{AT})\s++(?=[A-Za-z0-9-]+\.[A-Za-z0-9])", re.IGNORECASE)
NAME_BEFORE = re.compile(r"[A-Za-z0-9]+[0-9._+]+[A-Za-z0-9]+\Z")
NUMBERED_BEFORE = re.compile(r"[A-Za-z][0-9]+\Z")

#: Spelled digits, by value, in English, German, French and Spanish (but "un", which is an article).
DIGIT_WORDS = {
    "zero": 0, "oh": 0, "null": 0, "zéro": 0, "cero": 0,
    "one": 1, "eins": 1, "uno": 1,
    "two": 2, "zwei": 2, "deux": 2, "dos": 2,
    "three": 3, "drei": 3, "trois": 3, "tres": 3,
    "four": 4, "vier": 4, "quatre": 4, "cuatro": 4,
    "five": 5, "fünf": 5, "cinq": 5, "cinco": 5,
    "six": 6, "sechs": 6, "seis": 6,
    "seven": 7, "sieben": 7, "sept": 7, "siete": 7,
    "eight": 8, "acht": 8, "huit": 8, "ocho": 8,
    "nine": 9, "neun": 9, "neuf": 9, "nueve": 9,
}
LETTERS = re.compile(r"[^\W\d_]+")
WORD = "(?:" + "|".join(sorted(DIGIT_WORDS, key=len, reverse=True)) + ")"
# At least three digits follow each other; the first is spelled, the others may be plain.
SPELLED = re.compile(rf"\b{WORD}(?:[\s,-]++(?:{WORD}|[0-9])\b){{2,}}", re.IGNORECASE)
SPELLED_WORD = re.compile(rf"\b({WORD})\b[\s,-]*", re.IGNORECASE)
PLUS_BEFORE = re.compile(r"\bplus[\s,-]+\Z", re.IGNORECASE)
LONG_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){8,14}(?![\x20().-]{0,2}[0-9])")


def mail_spans(text: str) -> list[tuple[int, int]]:
    """Each ``@`` with a host after it, extended over the name before it."""
    spans, free = [], 0
    for m in MAIL_HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in MAIL_NAME:
            start -= 1
        if start < m.start():
            spans.append((start, m.end()))
            free = m.end()
    return spans


def small_parts(ip: str) -> bool:
    return all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in ip.split("."))


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [("email", s, e) for s, e in mail_spans(text)] if "@" in text else []
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if small_parts(m[0])]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(d):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return spans


class Rewritten:
    """A text in which pieces were replaced, and the way back to the source."""

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        pieces, self.at, self.source, self.end, size, done = [], [], [], [], 0, 0
        for start, end, new in sorted(edits):
            if start < done:
                continue
            for piece, s, e in ((text[done:start], done, None), (new, start, end)):
                if piece:
                    self.at.append(size)
                    self.source.append(s)
                    self.end.append(e)
                    pieces.append(piece)
                    size += len(piece)
            done = end
        self.at.append(size)
        self.source.append(done)
        self.end.append(None)
        self.text = "".join([*pieces, text[done:]])

    def back(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of the rewritten text; a replaced piece maps to all it replaced."""
        i, j = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        first = self.source[i] + (start - self.at[i] if self.end[i] is None else 0)
        last = self.end[j] if self.end[j] is not None else self.source[j] + end - self.at[j]
        return first, last


def is_prose(text: str, m: re.Match) -> bool:
    """Whether a match of ``SPOKEN_MAIL`` reads like "at this point in" and nothing around it speaks for an address."""
    if not m[3] or m[1].lower() != "at":
        return False
    host, dot, *more = m[2].lower().split()
    if host in POINTERS and dot != "dot":
        return True
    before = max(0, m.start() - 80), m.start()
    return m[3].lower() in WORD_ENDINGS and not more and not any(p.search(text, *before) for p in (NAME_BEFORE, NUMBERED_BEFORE, DOT_BEFORE))


def mail_edits(text: str, low: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in BRACKETED.finditer(text):
        start = m.start()
        while start and text[start - 1] == " ":
            start -= 1
        edits.append((start, m.end(), "@" if m[1] else "."))
    if any(d in low for d in DOT.split("|")):
        for m in SPOKEN_MAIL.finditer(text):
            if is_prose(text, m):
                continue
            edits.append((m.start(), m.end(), "@"))
            at = m.end()
            while dot := SPOKEN_DOT.match(text, at):
                edits.append((dot.start(2), dot.end(2), "."))
                at = dot.end()
            before = m.start()
            while dot := DOT_BEFORE.search(text, max(0, before - 80), before):
                edits.append((dot.start(), dot.end(), "."))
                before = dot.start()
        edits += [(m.start(), m.end(), ".") for m in DOT_IN_NUMBER.finditer(text)]
    for m in HALF_SPOKEN.finditer(text):
        if NAME_BEFORE.search(text, max(0, m.start() - 80), m.start()):
            edits.append((m.start(), m.end(), "@"))
    return edits


def digit_edits(text: str, low: str) -> list[tuple[int, int, str]]:
    edits = []
    if DIGIT_WORDS.keys().isdisjoint(LETTERS.findall(low)):
        return edits
    for run in SPELLED.finditer(text):
        if plus := PLUS_BEFORE.search(text, max(0, run.start() - 12), run.start()):
            edits.append((plus.start(), plus.end(), "+"))
        for m in SPELLED_WORD.finditer(text, run.start(), run.end()):
            edits.append((m.start(1), m.end(1), str(DIGIT_WORDS[m[1].lower()])))
            if m.end(1) < m.end() < run.end():
                edits.append((m.end(1), m.end(), " "))
    return edits


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show once disguises are undone, at their place in ``text``."""
    plain = text
    if not text.isascii() and DISGUISED.search(text):
        plain = DISGUISED.sub(lambda m: PLAIN[ord(m[0])], text)
    low = plain.lower()
    spelled = digit_edits(plain, low)
    edits = mail_edits(plain, low) + spelled
    if not text.isascii():
        edits += [(m.start(), m.end(), "") for m in HIDDEN.finditer(text)]
    if not edits and plain is text:
        return []
    new = Rewritten(plain, edits)
    found = [(k, *new.back(s, e)) for k, s, e in plain_spans(new.text)]
    if spelled:
        numbers = [new.back(m.start(), m.end()) for m in LONG_NUMBER.finditer(new.text)]
        words = sorted(s for s, _, c in spelled if c.isdigit())
        for s, e in numbers:
            if bisect_right(words, e) - bisect_right(words, s - 1) >= 5 and not any(a < e and s < b for _, a, b in found):
                found.append(("phone", s, e))
    return found


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


def scan(texts: list[str | None]):
    rows = []
    for text in texts:
        base = plain_spans(text or "")
        more = [x for x in disguised_spans(text or "") if not any(x[0] == k and x[1] < e and s < x[2] for k, s, e in base)]
        kinds = [k for k, _, _ in base]
        digest = hashlib.sha256(listed(base).encode()).hexdigest()
        rows.append((*(kinds.count(k) for k in KINDS), digest, listed(base + more), len(more)))
    return list(zip(*rows))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text, in code points of the source with an exclusive end.

    A null or empty text has no spans. Repeated rows each get their result;
    other columns are ignored. ``n_disguised`` counts the spans that showed
    only after rewriting.
    """
    columns = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"
    return map_texts(docs, columns, scan)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, one row per document."""
    return find_personal_data(read_corpus(spark, folder, "documents"))
