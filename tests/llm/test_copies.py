"""Copies, near copies and benchmark leaks against comparisons of all pairs of small tables."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from trajlake.llm import benchmark_leaks, exact_copies, near_copies

LONG = "A sentence that goes on. " * 2000


def test_chunks_join_to_the_text(spark):
    texts = [LONG, "x" * 20_000, "é\n" * 900, "a. b"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", exact_copies.cut(F.col("text")).alias("c")).collect()
    assert all("".join(r.c) == texts[r.i] for r in rows)
    assert all(len(c) <= exact_copies.MAX_CHUNK for r in rows for c in r.c)


def test_exact_copies(make_docs):
    docs = [(1, "a"), (2, None), (3, ""), (4, "a"), (5, LONG), (6, LONG + " "), (7, LONG), (8, "A"), (8, "A")]
    rows = exact_copies.group_copies(make_docs(docs)).collect()
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows)
    assert got == [(1, 4, 2, False), (2, 3, 2, False), (3, 3, 2, True), (4, 4, 2, True), (5, 7, 2, False), (6, 6, 1, True), (7, 7, 2, True), (8, 8, 2, False), (8, 8, 2, True)]
    assert exact_copies.group_copies(make_docs([])).count() == 0


def test_chunks_that_share_a_hash_keep_apart(spark):
    chunks = spark.createDataFrame([(1, b"x"), (1, b"y"), (1, b"y"), (2, b"z")], "hash long, digest binary")
    assert {(r.hash, bytes(r.digest)) for r in exact_copies.clashing_chunks(chunks).collect()} == {(1, b"x"), (1, b"y")}


def by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(make_docs):
    random.seed(4)
    base = [" ".join(random.choices("the a of Wood stone É river x hill".split(" "), k=n)) for n in (0, 1, 2, 3, 40, 300)]
    texts = [*base, None, " \n", *(t + " end" for t in base), *(base[5].replace("stone", "STONE", k) for k in (1, 2)), *(base[5] + " a" * k for k in range(8))]
    prints = [by_definition(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    rows = near_copies.group_near_copies(make_docs(list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == [(i, f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, component))]


def test_links_join_every_pair_within_three_bits(spark):
    random.seed(6)
    prints = [random.getrandbits(64) for _ in range(40)]
    for p in prints[:20]:
        for _ in range(4):
            for _ in range(random.randint(1, 4)):
                p ^= 1 << random.randrange(64)
            prints.append(p)
    prints = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    component = {p: p for p in prints}
    near = {p: [q for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= 3] for p in prints}
    for _ in prints:
        component = {p: min(component[q] for q in near[p]) for p in prints}
    links = near_copies.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    got = {r.node: r.component for r in near_copies.connected_components(links).collect()}
    assert {p: got.get(p, p) for p in prints} == component


def test_benchmark_leaks(spark, make_docs):
    random.seed(8)
    words = [f"w{i}" for i in range(4000)]
    item = lambda n: " ".join(random.choices(words, k=n))
    items = [(i, item(n)) for i, n in enumerate([5, 6, 12, 30, 60, 200])] + [(6, "two words"), (7, None), (8, "")]
    docs = [(100 + i, f"{item(3000)} {(t or '').upper().replace(' ', ', ')}. {item(500)}") for i, t in items]
    docs += [(200 + 10 * i + int(share * 9), item(50) + " " + " ".join(t.split()[: int(len(t.split()) * share)]) + " " + item(50)) for i, t in items[3:6] for share in (0.5, 0.85, 0.95)]
    docs += [(305, "two other words"), (306, "only two WORDS here"), (300, "Two words!"), (301, None), (302, ""), (303, items[4][1]), (304, items[4][1])]
    split = lambda t: re.findall(r"\w+", (t or "").lower())
    runs = lambda w, n: {tuple(w[i : i + n]) for i in range(len(w) - n + 1)}
    held = lambda t, q: len(runs(t, min(5, len(q))) & runs(q, min(5, len(q)))) >= 0.8 * len(runs(q, min(5, len(q))))
    want = {(d, i) for d, t in docs for i, q in items if split(q) and held(split(t), split(q))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks.find_leaks(make_docs(docs), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == sorted(want)
    assert {(106, 6), (300, 6), (306, 6), (303, 4), (304, 4)} <= want and (305, 6) not in want
    assert benchmark_leaks.find_leaks(make_docs([]), benchmark).count() == 0
