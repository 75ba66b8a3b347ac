"""String expressions that must agree with JavaScript's UTF-16 strings.

Session ids and project paths are measured and escaped per UTF-16 code
unit, so these helpers work on the UTF-16BE bytes of a string rather than
on Spark's code points.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Code units that pass through key encoding unchanged: A-Z a-z 0-9 . _ -
# (hex of the UTF-16BE unit, as produced by Spark's upper-case hex()).
_SAFE_UNIT = "^00(2D|2E|3[0-9]|4[1-9A-F]|5[0-9A]|5F|6[1-9A-F]|7[0-9A])$"


def utf16_units(s: Column) -> Column:
    """Length of a string in UTF-16 code units (astral characters count 2)."""
    return (F.octet_length(F.encode(s, "UTF-16BE")) / 2).cast("bigint")


def truncate_utf16(s: Column, max_units: int) -> Column:
    """Keep at most ``max_units`` UTF-16 code units of a string.

    A high surrogate left alone at the cut is dropped, since Spark strings
    cannot hold half a character.
    """
    raw = F.encode(s, "UTF-16BE")
    head = F.substring(raw, 1, 2 * max_units)
    last_hi = F.conv(F.hex(F.substring(head, 2 * max_units - 1, 1)), 16, 10).cast("int")
    head = F.when((last_hi >= 0xD8) & (last_hi <= 0xDB), F.substring(head, 1, 2 * max_units - 2)).otherwise(head)
    return F.when(F.octet_length(raw) > 2 * max_units, F.decode(head, "UTF-16BE")).otherwise(s)


def encode_key_segment(s: Column) -> Column:
    """Escape one object-key segment.

    ``A-Z a-z 0-9 . _ -`` pass through; every other UTF-16 code unit becomes
    ``~`` followed by four upper-case hex digits.
    """
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    escaped = F.transform(
        units,
        lambda u: F.when(u.rlike(_SAFE_UNIT), F.chr(F.conv(u, 16, 10).cast("bigint"))).otherwise(F.concat(F.lit("~"), u)),
    )
    return F.when(s.isNull(), F.lit(None)).otherwise(F.array_join(escaped, ""))


def project_slug(cwd: Column) -> Column:
    """Project folder name for a working directory.

    A null cwd is ``_no-cwd``. Runs of ``/``, ``\\`` or ``:`` become one
    ``-``, the rest is escaped like a key segment, leading dashes go, an
    empty result is ``root``, and the slug is cut to 251 characters and
    wrapped in ``--``. An empty cwd has no slug (null).
    """
    collapsed = F.regexp_replace(cwd, r"[/\\:]+", "-")
    escaped = F.regexp_replace(encode_key_segment(collapsed), "^-+", "")
    slug = F.when(escaped == "", F.lit("root")).otherwise(escaped)
    return (
        F.when(cwd.isNull(), F.lit("_no-cwd"))
        .when(cwd == "", F.lit(None))
        .otherwise(F.concat(F.lit("--"), F.substring(slug, 1, 251), F.lit("--")))
    )


def trim_prefix(prefix: str) -> str:
    """Key prefix with surrounding slashes removed."""
    return prefix.strip("/")


def join_key(prefix: str, *parts: Column) -> Column:
    """Object key ``prefix/part/...``, with no leading slash for an empty prefix."""
    clean = trim_prefix(prefix)
    cols = ([F.lit(clean)] if clean else []) + list(parts)
    return F.concat_ws("/", *cols)


def pad14(n: Column) -> Column:
    """Zero-pad a byte offset to 14 digits, as segment keys do."""
    return F.format_string("%014d", n)


def segment_name(offset_start: Column, offset_end: Column) -> Column:
    """File name of a segment object covering ``[offset_start, offset_end)``."""
    return F.concat(pad14(offset_start), F.lit("-"), pad14(offset_end), F.lit(".jsonl.zstd"))
