"""The corpus pipeline keeps what it should of a few odd documents."""

import corpus_pipeline
from trajlake.llm import language


def test_stages_keep_one_clean_document_of_each(spark, make_docs, tmp_path):
    story = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400))
    item = "which river runs through the old town near the stone bridge and the mill"
    docs = [(1, story, "en", "s1"), (2, story, "en", "s1"), (3, story + " end", "en", "s2"), (4, None, "en", "s1"), (5, "1 2 3", None, None)]
    docs += [(6, f"a test asks {item} today", "en", "s2"), (7, "a short clean text of its own", "en", None)]
    make_docs(docs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = make_docs([]).columns
    current, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == columns
        left.append(sorted(r.doc_id for r in current.collect()))
    assert left == [[1, 2, 3, 6, 7], [2, 3, 6, 7], [2, 6, 7], [2, 7]]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "copies").collect()} <= {2, 7}


def test_the_language_stage_follows_the_predicted_language(spark, make_docs):
    german, english = "die ungen der schichten und verpflichtung", "the thing that was there with them"
    docs = [(i, f"{t} {t}", lang) for i in range(20) for t, lang in ((german, "de"), (english, "en"), ("los niños que están aquí", "es"), ("il était une fois", "fr"))]
    odd = [(100, german, None), (101, "\u6771\u4eac", None), (102, "...", "de")]
    kept = language.keep_known_languages(spark, make_docs(docs + odd), "")
    assert {r.doc_id: r.lang for r in kept.filter("doc_id >= 100").collect()} == {100: "de"} and kept.count() == len(docs) + 1
