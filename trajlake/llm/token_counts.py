"""Count the tokens of texts, and count again after edits without encoding all anew.

A byte-pair tokenizer first splits a text into pieces, and no piece crosses from
a character that is no white space to one that is. Leaves of about
``LEAF_CHARS`` characters are cut only there, so their token counts add up to
the text's. A tree of sums over the leaves is kept for every document. An edit
encodes the leaves that it touches, widened to cuts that still hold, and
corrects the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from functools import cache

import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from trajlake.llm.common import map_texts, read_corpus

LEAF_CHARS = 1024
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits texts into pieces.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CUT = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \n])")
MAIL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MASK = "[email]"


@cache
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def cuts(text: str, start: int, end: int) -> list[int]:
    """``start`` and the leaf borders after it, short of ``end``."""
    out = [start]
    while (m := CUT.search(text, out[-1] + LEAF_CHARS, end)) and m.start() < end:
        out.append(m.start())
    return out


class CountTree:
    """Leaf starts of a text and a tree of token sums over them, in which node i is the sum of 2i and 2i + 1."""

    def __init__(self, text: str, count):
        self.text, self.count = text, count
        self.starts = cuts(text, 0, len(text))
        self.build([count(text[a:b]) for a, b in zip(self.starts, [*self.starts[1:], len(text)])])
        self.encoded = len(text)

    @classmethod
    def saved(cls, text: str, starts: list[int], sums: list[int], count) -> CountTree:
        """The tree of ``text`` as it was saved; nothing is encoded."""
        tree = cls.__new__(cls)
        tree.text, tree.count, tree.starts, tree.sums = text, count, list(starts), list(sums)
        tree.leaves, tree.encoded = len(starts), 0
        return tree

    def build(self, counts: list[int]) -> None:
        self.leaves = len(counts)
        self.sums = [0] * self.leaves + counts
        for i in range(self.leaves - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def total(self) -> int:
        return self.sums[1] if self.leaves > 1 else self.sums[-1]

    def set_leaf(self, leaf: int, count: int) -> None:
        node = leaf + self.leaves
        change = count - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace each ``text[start:end]`` by a new text; edits are in order and do not overlap.

        A leaf border holds if the characters on both its sides stay. The text
        between two borders that hold is cut into leaves anew. They take the
        places of the old ones in the tree, which is summed again from its
        leaves only where these are too few.
        """
        pieces, at, shifts, runs = [], 0, [], []
        for start, end, new in edits:
            first = max(0, bisect_left(self.starts, start) - 1)
            last = min(bisect_right(self.starts, end), self.leaves)
            if runs and first < runs[-1][1]:
                runs[-1][1] = max(last, runs[-1][1])
            else:
                runs.append([first, last])
            pieces += [self.text[at:start], new]
            at = end
            shifts.append((end, len(new) - (end - start)))
        old_size = len(self.text)
        self.text = "".join([*pieces, self.text[at:]])
        self.encoded, moved, k, begin = 0, 0, 0, 0
        borders, old_counts = [*self.starts, old_size], self.sums[self.leaves :]
        starts, counts = [], []
        for first, last in runs:
            starts += [s + moved for s in borders[begin:first]]
            counts += old_counts[begin:first]
            new_first = borders[first] + moved
            while k < len(shifts) and shifts[k][0] <= borders[last]:
                moved += shifts[k][1]
                k += 1
            new_last = borders[last] + moved
            new = cuts(self.text, new_first, new_last)
            unused = last - first - len(new)
            starts += new + [new_last] * unused
            counts += [self.count(self.text[a:b]) for a, b in zip(new, [*new[1:], new_last])] + [0] * unused
            self.encoded += new_last - new_first
            begin = last
        self.starts = starts + [s + moved for s in borders[begin:-1]]
        counts += old_counts[begin:]
        if len(counts) > self.leaves:
            self.build(counts)
        else:
            for first, last in runs:
                for leaf in range(first, last):
                    self.set_leaf(leaf, counts[leaf])


def mask_mail(text: str) -> list[tuple[int, int, str]]:
    """Edits that hide e-mail addresses."""
    return [(m.start(), m.end(), MASK) for m in MAIL.finditer(text)] if "@" in text else []


def _count(docs: DataFrame, ranks: str, edits, tree_of, column: str) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def work(values: list):
        encode = encoder(SparkFiles.get(name)).encode_ordinary
        rows = []
        for value in values:
            tree = tree_of(value, lambda part: len(encode(part)))
            before, changes = tree.total, edits(tree.text)
            tree.encoded = 0
            if changes:
                tree.edit(changes)
            rows.append((before, tree.total, len(changes), tree.encoded, tree.starts, tree.sums))
        return list(zip(*rows))

    columns = "tokens long, tokens_after long, n_edits int, encoded_again long, leaf_starts array<int>, tree array<long>"
    return map_texts(docs, columns, work, column)


def count_tokens(docs: DataFrame, ranks: str, edits=mask_mail) -> DataFrame:
    """Tokens of every text before and after ``edits(text)``, and how much had to be encoded again.

    ``ranks`` is the path of the tokenizer's rank file on the driver; Spark
    ships it to the executors. A null or empty text has no tokens. ``tree``
    holds the sums after the edits and ``leaf_starts`` the leaves' places in the
    edited text; ``recount_tokens`` goes on from there. Repeated rows each
    get their result; other columns are ignored.
    """
    return _count(docs, ranks, edits, lambda text, count: CountTree(text or "", count), "text")


def recount_tokens(docs: DataFrame, ranks: str, edits) -> DataFrame:
    """The same for texts counted before, of which only what ``edits`` touches is encoded.

    ``docs`` holds each text as the edits before left it, beside the
    ``leaf_starts`` and ``tree`` saved then. Without these a text is counted anew.
    """

    def tree_of(saved: dict, count) -> CountTree:
        text = saved["text"] or ""
        if saved["leaf_starts"] is None or saved["tree"] is None:
            return CountTree(text, count)
        return CountTree.saved(text, saved["leaf_starts"], saved["tree"], count)

    return _count(docs.select("doc_id", F.struct("text", "leaf_starts", "tree").alias("saved")), ranks, edits, tree_of, "saved")


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of all documents, before and after their e-mail addresses are masked."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return count_tokens(read_corpus(spark, folder, "documents"), ranks)
