"""Every corpus operator on empty tables, null ids, missing labels and texts that could make a search slow."""

import base64
import json
import os
import random
import time

import corpus_pipeline
from trajlake.llm import language, near_copies, personal_data, secret_scan, source_mix, token_counts, toxicity, url_filter
from trajlake.llm.common import read_corpus

# All names, numbers and credentials here are made up for the tests.


def seconds(work, text):
    began = time.process_time()
    work(text)
    return time.process_time() - began


def test_long_runs_are_searched_in_a_pass():
    blank = " " * 1_000_000
    tokens = base64.urlsafe_b64encode(json.dumps([{"a": 1}] * 100_000).encode()).decode()
    for text in (blank, f"a at{blank}b dot{blank}c.com", "one" + blank, f"1 dot{blank}", "(" + blank + ")", tokens, tokens + "." + tokens, ". " * 500_000):
        assert seconds(personal_data.disguised_spans, text) < 10
        assert seconds(secret_scan.confirmed_spans, text) < 10


def test_secrets_inside_encoded_text():
    encode = lambda text: base64.b64encode(text.encode()).decode()
    der = base64.encodebytes(bytes([0x30, 3 * 9, 2, 1, 0]) + bytes([2, 1, 5]) * 8).decode()
    token = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "me"})) + ".c2ln"
    hidden = [f"-----BEGIN PRIVATE KEY-----\n{der}-----END PRIVATE KEY-----", token, "für alle: password=hunter2hunter2", encode("token=abcdefgh12")]
    for text in hidden:
        assert secret_scan.confirmed_spans(f"v: {encode(text)}") == [(3, "encoded_secret", 3 + len(encode(text)))]
    assert secret_scan.confirmed_spans(f"jwt_{token}") == [(4, "signed_token", 4 + len(token))]
    assert secret_scan.confirmed_spans(f"v: {encode('nothing to hide, für niemanden')}") == []


def test_spoken_numbers():
    found = {"192 dot 168 dot 0 dot 1": "ip", "plus four 9 one 7 two 5 five five 5 one two three": "phone"}
    for text, kind in found.items():
        assert personal_data.disguised_spans(f"at {text}, ok") == [(kind, 3, 3 + len(text))]
    assert personal_data.disguised_spans("it rose from 3 point 5 to one 7 of two") == []


def test_empty_tables(spark, make_docs):
    none = make_docs([])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANKS_FILE)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    made = [
        secret_scan.find_secrets(none), personal_data.find_personal_data(none), near_copies.group_near_copies(none),
        source_mix.mix_sources(none, source_mix.F.array("source")), token_counts.count_tokens(none, ranks),
        language.label_languages(none, language.learn_languages(none)), toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")),
    ]
    assert [df.count() for df in made] == [0] * len(made)


def test_no_labels_to_learn_from(make_docs):
    docs = make_docs([(1, "some text"), (2, None)])
    rows = language.label_languages(docs, language.learn_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in rows] == [("und", 0.0)] * 2


def test_stages_keep_clean_documents_without_id(spark, make_docs, tmp_path):
    random.seed(3)
    words = [f"{a}{b}{c}" for a in "klmn" for b in "aeiou" for c in "rst"]
    text = lambda: " ".join(random.choices(words, k=80))
    item = " ".join(random.choices(words, k=20))
    clean, twin = [text() for _ in range(4)], text()
    rows = [(None, t, "en", "s") for t in clean] + [(5, twin, "en", "s"), (None, twin + " end", "en", "s"), (None, f"{text()} {item}", "en", "s")]
    make_docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = read_corpus(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(r.text for r in docs.collect()) == sorted([*clean, twin])


def test_stages_pass_on_empty_tables(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_the_mix_does_not_depend_on_how_rows_are_stored(make_docs):
    random.seed(9)
    rows = [(i, "w " * random.randint(0, 30), None, random.choice("abb")) for i in range(600)] + [(3, "w w", None, "a")] * 3
    mixed = lambda docs: sorted(tuple(r) for r in source_mix.mix_sources(docs, source_mix.F.array("source")).select("doc_id", "size", "copies").collect())
    first = mixed(make_docs(rows).coalesce(1))
    random.shuffle(rows)
    assert mixed(make_docs(rows).repartition(7)) == first
