"""Repeated passages against a count of every string of the given length."""

import hashlib
import random
from collections import Counter

import pytest

from trajlake.llm import common, repeated_passages as R


def by_counting(texts, length):
    """Bytes removed, runs and digest of the rest, from a table of all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p : p + length] for d in data for p in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if seen[d[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rows.append((len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return rows


def random_texts(seed):
    """Made-up texts that share passages around the length in question, some edited, some of few letters."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 7)))
    passages = [" ".join(word() for _ in range(draw.randint(5, 60))) for _ in range(4)]
    texts = [None, "", "short", "a" * 150, "ab" * 90, " " * 41]
    for _ in range(40):
        parts = []
        for _ in range(draw.randint(1, 5)):
            p = draw.choice(passages)
            a, b = sorted(draw.randint(0, len(p)) for _ in range(2))
            parts += [draw.choice([p, p[a:b], p[:a] + "X" + p[a:]]), " ".join(word() for _ in range(draw.randint(0, 12)))]
        texts.append(" ".join(parts))
    return texts + draw.sample(texts, 5)


@pytest.mark.parametrize("length, seed", [(40, 1), (41, 2), (64, 3)])
def test_equals_a_count_of_all_strings(make_docs, monkeypatch, length, seed):
    monkeypatch.setattr(common, "ROWS_OUT", 100)
    texts = random_texts(seed)
    got = R.remove_repeats(make_docs([(i, t) for i, t in enumerate(texts)]), length).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == by_counting(texts, length)


def test_null_and_repeated_ids_and_an_empty_table(make_docs):
    passage = "".join(random.Random(5).choices("abc ", k=500))
    rows = [(None, passage), (None, "x" + passage), (7, "clean"), (7, "other"), (8, None)]
    got = R.remove_repeats(make_docs(rows)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (5, 0), (5, 0), (500, 500), (501, 500)]
    assert R.remove_repeats(make_docs([])).collect() == []


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    data = bytes(random.Random(6).choices(b"ab ", k=5000)) + b"z" * 900
    whole = [a.tolist() for a in R.anchors(data)]
    monkeypatch.setattr(R, "BLOCK", 64)
    assert [a.tolist() for a in R.anchors(data)] == whole
    assert whole[1][1:] == [last + 1 for last in whole[2][:-1]] and whole[2][-1] == len(data) - R.LENGTH
