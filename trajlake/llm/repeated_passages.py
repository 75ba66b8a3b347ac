"""Remove passages that occur more than once in a corpus, by distributed prefix doubling.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
somewhere else. Positions are ranked by what follows them, over 100 bytes at
first. Each further round ranks them by the pair of two such ranks, the second
taken at a growing offset, until 400 bytes are told apart. Positions whose rank
no other has are unique and leave, so later rounds hold only what repeats.

Not every position need be ranked. Each string of 400 bytes has an anchor in its
first half, the position with the smallest hash of the eight bytes there. Equal
strings have equal anchors, so a string can only repeat where the 200 bytes after
its anchor do. The strings of one anchor are then looked at together: where the
stretch that they cover occurs twice, they all repeat. Only where stretches
differ, at the ends of a repeat and around an edit, a round looks at groups of 25
neighbouring strings, and the last one at single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import BROADCAST_ROWS, flat_map_rows, read_corpus
from trajlake.session import write_once

LENGTH = 400
#: Positions of a text looked at together, which bounds a task's memory for long texts.
BLOCK = 1 << 20

ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def anchors(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor of ``data``, and the first and last start of the strings that it stands for.

    The anchor of the string at ``p`` is the position in ``p .. p + length/2``
    with the smallest hash of eight bytes, the last one of equals. It depends
    on the string alone.
    """
    window, starts = length // 2, len(data) - length + 1
    found, firsts = [], []
    for at in range(0, max(starts, 0), BLOCK):
        count = min(BLOCK, starts - at)
        size = count + window - 1
        grams = np.empty(size, dtype=np.uint64)
        for k in range(min(8, size)):
            grams[k::8] = np.frombuffer(data, dtype="<u8", offset=at + k, count=len(range(k, size, 8)))
        # The hash above, the position below, turned over so that the last of equals is smallest.
        least = (grams * ODD_FACTOR) & np.uint64(0xFFFFFFFF00000000) | np.arange(size, 0, -1, dtype=np.uint64)
        span = 1
        while span * 2 <= window:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < window:
            least = np.minimum(least[: count], least[window - span : window - span + count])
        chosen = at + size - (least[:count] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(chosen, prepend=found[-1][-1] if found else -1))
        if len(new):
            found.append(chosen[new])
            firsts.append(new + at)
    if not found:
        return (np.empty(0, dtype=np.int64),) * 3
    at, first = np.concatenate(found), np.concatenate(firsts)
    return at, first, np.append(first[1:], starts) - 1


def rank(data: bytes) -> int:
    """A name for a string; as a signed 64-bit integer."""
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """The texts of the rows in ``lists``, with what it says of them. Where few rows are asked for, only their texts travel."""
    lists = write_once(lists)
    if lists.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        texts = texts.join(F.broadcast(lists.select("row")), "row", "left_semi")
    return texts.join(lists, "row")


def rerank(spots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sort out ``spots``, each a few neighbouring strings of a text, by their rank pairs.

    A spot's pair ranks what all its strings have in common, and ``stretch``
    all that they cover together. Returned are the spans of open spots whose
    stretch occurs twice, so that all their strings repeat, and the spots to look
    into: one for each stretch that shares its pair with another stretch.
    """
    pair = ["rank", "next_rank"]
    spot = F.struct("row", "at", "start", "end", "open")
    stretches = write_once(spots.groupBy(*pair, "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(spot).alias("one")))
    whole = spots.filter("open").join(stretches.filter("n > 1").select(*pair, "stretch"), [*pair, "stretch"]).select("row", "start", "end")
    several = stretches.groupBy(*pair).agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select(*pair)
    several = write_once(several)
    looked_into = stretches.join(several, pair).select("one.row", "one.at", "one.start", "one.end", (F.col("one.open") & (F.col("n") == 1)).alias("open"))
    return whole, looked_into


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where ``texts(row, data)`` repeats itself or another: ``row``, ``start`` and ``end`` of spans that may overlap.

    ``row`` is unique and ``data`` binary. The spans of a row cover just the
    bytes that lie in a string of ``length`` bytes that starts twice or more.
    """
    half, quarter = length // 2, length // 4
    spots = "row long, at long, start long, end long, open boolean, rank long, next_rank long, stretch long"

    def first_ranks(row: int, data: bytes) -> Iterator[tuple]:
        for at in anchors(data, length)[0].tolist():
            yield row, rank(data[at : at + quarter])

    ranked = write_once(flat_map_rows(texts, "row long, rank long", first_ranks))
    shared = ranked.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank")
    shared = write_once(shared)
    shared = ranked.join(shared, "rank").groupBy("row").agg(F.collect_set("rank").alias("ranks"))

    def anchor_spots(row: int, data: bytes, ranks: list[int]) -> Iterator[tuple]:
        ranks = set(ranks)
        for at, first, last in zip(*(a.tolist() for a in anchors(data, length))):
            if (own := rank(data[at : at + quarter])) in ranks:
                stretch = rank(data[first : last + length] + b"%d %d" % (at - first, last - at))
                yield row, at, first, last + length, True, own, rank(data[at + quarter : at + half]), stretch

    whole, looked_into = rerank(write_once(flat_map_rows(with_lists(texts, shared), spots, anchor_spots)))

    def pieces(row: int, data: bytes, spots: list[dict]) -> Iterator[tuple]:
        for s in spots:
            yield row, s["at"], s["start"], s["open"], data[s["start"] : s["end"]]

    looked_into = looked_into.groupBy("row").agg(F.collect_list(F.struct("at", "start", "end", "open")).alias("spots"))
    piece = "row long, at long, start long, open boolean, data binary"
    cut = write_once(flat_map_rows(with_lists(texts, looked_into), piece, pieces), compression="zstd")

    def spots_of(width: int) -> Callable[..., Iterator[tuple]]:
        """Strings of a piece in groups of ``width`` starts, counted from the anchor."""

        def make(row: int, at: int, start: int, is_open: bool, data: bytes) -> Iterator[tuple]:
            last = start + len(data) - length
            for k in range((at - last) // width, (at - start) // width + 1):
                first_of, last_of = max(start, at - (k + 1) * width + 1), min(last, at - k * width)
                common, common_end = at - k * width - start, at - (k + 1) * width + 1 + length - start
                stretch = data[first_of - start : last_of + length - start] + b"%d %d" % (at - first_of, last_of - at)
                pair = rank(data[common : common + half]), rank(data[common_end - half : common_end])
                yield row, at, first_of, last_of + length, is_open, *pair, rank(stretch)

        return make

    grouped, looked_into = rerank(write_once(flat_map_rows(cut, spots, spots_of(max(1, length // 16)))))
    near = cut.select("row", "at", F.col("start").alias("origin"), "data").join(looked_into, ["row", "at"])
    near = near.select("row", "at", "start", "open", F.expr("substring(data, int(start - origin + 1), int(end - start))").alias("data"))
    single, _ = rerank(write_once(flat_map_rows(near, spots, spots_of(1))))
    # The strings of one anchor overlap, so the first and the last that repeat bound what they cover.
    return whole.union(grouped).union(single)


def cut_out(data: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes removed, runs removed, and the SHA-256 of what is left."""
    kept, removed, runs, at = hashlib.sha256(), 0, 0, -1
    for start, end in sorted(spans):
        if start > at:
            kept.update(memoryview(data)[max(at, 0) : start])
            runs += 1
        removed += max(0, end - max(at, start))
        at = max(at, end)
    kept.update(memoryview(data)[max(at, 0) :])
    return removed, runs, kept.hexdigest()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs``: its bytes, those in repeated passages, and a digest of the rest.

    Texts are taken as UTF-8; a null text counts as empty. A text of fewer than
    ``length`` bytes loses nothing. Equal longer texts lose everything, in every
    row. ``doc_id`` may be null or repeat; other columns are ignored.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    numbered = write_once(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", data.alias("data")), compression="zstd")
    whole = numbered.select("row", "doc_id", F.octet_length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("digest"))
    texts = numbered.select("row", "data").filter(F.octet_length("data") >= length)
    spans = repeated_spans(texts, length).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    spans = write_once(spans)

    # Most texts with repeats go as a whole; only the others have to be read again.
    reach = F.aggregate("spans", F.lit(0).cast("long"), lambda to, s: F.when(s.start <= to, F.greatest(to, s.end)).otherwise(to))
    all_gone = spans.join(whole.select("row", "n_bytes"), "row").filter(reach == F.col("n_bytes"))
    all_gone = all_gone.select("row", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(b""), 256).alias("kept"))

    def cut(row: int, data: bytes, spans: list[dict]) -> Iterator[tuple]:
        yield row, *cut_out(data, [(s["start"], s["end"]) for s in spans])

    some_left = with_lists(texts, spans.join(all_gone.select("row"), "row", "left_anti"))
    changed = all_gone.union(flat_map_rows(some_left, "row long, n_removed long, n_spans long, kept string", cut))
    return whole.join(changed, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept", "digest").alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages that occur elsewhere."""
    return remove_repeats(read_corpus(spark, folder, "documents"))
