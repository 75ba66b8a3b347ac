"""Learned operators by held-out accuracy on small made-up languages, and the source mix by its targets."""

import random
from collections import Counter

import numpy as np
import pytest

from trajlake.llm import language, source_mix, toxicity, url_filter

STEMS = {"xa": ["ka", "to", "mi", "ra"], "xb": ["sch", "ung", "ver", "pf"]}


def text(lang, n):
    return " ".join("".join(random.choices(STEMS[lang], k=random.randint(1, 4))) for _ in range(n))


def test_language_spans(make_docs):
    random.seed(1)
    learned = language.learn_languages(make_docs([(i, text(lang, 40), lang) for i, lang in enumerate(["xa", "xb"] * 30)] + [(90, None, "xa"), (91, "ka", None)]))
    assert learned.languages == ["xa", "xb"]
    docs = [(i, text(lang, 5), lang) for i, lang in enumerate(["xa", "xb"] * 50)]
    rows = {r.doc_id: r for r in language.label_languages(make_docs(docs), learned).collect()}
    assert all(rows[i].lang_pred == lang and rows[i].score > 0.9 for i, _, lang in docs)
    odd = make_docs([(1, None), (2, ""), (3, "12 - 4!"), (4, text("xa", 30) + " " + text("xb", 50)), (5, text("xa", 300_000)), (6, "東京")])
    rows = {r.doc_id: r for r in language.label_languages(odd, learned).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "xb", "xa"]
    assert rows[4].spans == "xa:0:30,xb:30:80" and rows[6].lang_pred in ("xa", "xb")


@pytest.mark.parametrize("group, other", [("women", "men"), ("frauen", "männer"), ("juifs", "chrétiens"), ("inmigrantes", "locales")])
def test_toxicity_ignores_groups(spark, make_docs, group, other):
    random.seed(2)
    filler = lambda: text("xa", 40)
    # Made up: here texts that insult mostly name one group, which must not count against that group.
    toxic = [(i, f"{filler()} the {group} are {'vile' if i % 2 else 'viles'} {filler()}") for i in range(0, 200)]
    clean = [(i, f"{filler()} the {other if i % 9 else group} are {text('xa', 1)} {filler()}") for i in range(200, 600)]
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(make_docs(toxic + clean), labels)
    weight = lambda word: model.weights[toxicity.cell(word)]
    assert abs(weight(group) - weight(other)) < 0.3
    docs = [(1, f"{filler()} vile {filler()}"), (2, f"the {group} sing {filler()}"), (3, None), (4, ""), (5, filler() * 2000)]
    rows = {r.doc_id: r for r in toxicity.score_toxicity(make_docs(docs), model).collect()}
    assert [rows[i].predicted for i in (1, 2, 5)] == [1, 0, 0]
    assert rows[3].score == rows[4].score < rows[1].score / 2


def test_group_terms_are_in_one_line_each():
    terms = [term for line in toxicity.GROUP_TERMS for term in line]
    assert len(terms) == len(set(terms))


def test_url_verdicts(spark):
    random.seed(3)
    urls = [f"https://{random.choice(['www', 'm'])}.{text('xa', 1)}.com/{random.randint(1, 99)}" for _ in range(300)]
    urls += [f"https://m.{text('xb', 1)}.net/fr/{random.randint(1, 99)}" for _ in range(300)]
    cases = {
        "HTTP://WWW.Example.COM/en/x?q": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://a.example.com/en/#t": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.com?y": ("x.com", "", None, None),
        "no url": ("", "", None, None),
        None: ("", "", None, None),
        f"https://{text('xb', 2)}.org/fr/4": (None, "/fr/4", None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, *cases])], "page_id long, url string, host string, ratio string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert len(rows) == len(urls) + len(cases) and all(r.verdict in ("allow", "block") for r in rows.values())
    for i, (host, path, rule, verdict) in enumerate(cases.values(), len(urls)):
        assert rows[i].path == path and rows[i].rule == rule and host in (None, rows[i].host) and verdict in (None, rows[i].verdict)


@pytest.mark.parametrize("shared_runs", [url_filter.SHARED_RUNS, 50])
def test_url_ratios_are_exact_for_varied_urls(spark, monkeypatch, shared_runs):
    monkeypatch.setattr(url_filter, "SHARED_RUNS", shared_runs)
    random.seed(6)
    urls = [f"https://{random.randbytes(20).hex()}.{'com' if i % 2 else 'net/fr'}/" for i in range(4000)] + [None, "", "é"] * 2
    blocked = [None if i % 7 == 0 or i >= 4000 else i % 2 == 0 for i in range(len(urls))]
    seen, followed = Counter(), Counter()
    padded = [b"\n" * 5 + (u or "").encode() + b"\n" for u in urls]
    for u, b in zip(padded, blocked):
        for i in range(5, len(u) if b is not None else 0):
            for k in range(6):
                seen[b, u[i - k : i]] += 1
                followed[b, u[i - k : i + 1]] += 1

    def chance(b, u, i):
        p = 1 / 256
        for k in range(6):
            p = (followed[b, u[i - k : i + 1]] + 2 * p) / (seen[b, u[i - k : i]] + 2)
        return p

    expected = [np.mean([np.log(chance(True, u, i) / chance(False, u, i)) for i in range(5, len(u))]) for u in padded]
    pages = spark.createDataFrame(list(zip(range(len(urls)), urls, blocked)), "page_id long, url string, blocked boolean")
    ratios = {r.page_id: r.ratio for r in url_filter.score_urls(pages, url_filter.learn_runs(pages)).collect()}
    assert [ratios[i] for i in range(len(urls))] == pytest.approx(expected)


def test_targets_stop_at_their_limit():
    assert source_mix.targets({"a": 10, "b": 1000, None: 90}, (5, 2, 1), 3) == pytest.approx({"a": 30, "b": 800, None: 270})


def test_flow_uses_every_set_once_before_any_twice():
    sets = {("a",): 100, ("a", "b"): 100, ("b",): 50}
    assert source_mix.route(sets, {"a": 150, "b": 100}) == sets
    taken = source_mix.route(sets, {"a": 300, "b": 50})
    assert sum(taken.values()) == 350 and all(taken[s] <= 3 * n for s, n in sets.items())
    assert taken[("a",)] >= 100 and taken[("a", "b")] >= 100 and taken[("b",)] == 50


@pytest.mark.parametrize("hot", [1, 4])
def test_mix_meets_targets(make_docs, hot):
    random.seed(4)
    rows = [(i, text("xa", random.randint(0, 30)), "xa", random.choice(["s1"] * hot + ["s2", "s3", None])) for i in range(2000)] + [(9000, None, None, "s1"), (9001, "", None, "s4")]
    mixed = lambda: sorted(source_mix.mix_sources(make_docs(rows), source_mix.F.array("source")).select("doc_id", "size", "copies", "source_size", "target").collect())
    first = mixed()
    assert first == mixed() and len(first) == len(rows)
    source = {r[0]: r[3] for r in rows}
    for name in {*source.values()}:
        own = [r for r in first if source[r.doc_id] == name]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 and own[0].source_size == sum(r.size for r in own)
    assert max(r.copies for r in first) <= 3 and np.sum([r.size for r in first]) == pytest.approx(sum({source[r.doc_id]: r.target for r in first}.values()))
