"""Key escaping, project slugs, UTF-16 lengths and argument truncation."""

from pyspark.sql import functions as F

from trajlake.functions.text import encode_key_segment, join_key, project_slug, segment_name, truncate_utf16, utf16_units


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_key_segment_escaping(spark):
    assert one(spark, encode_key_segment(F.col("s")), "we~ird/id") == "we~007Eird~002Fid"
    assert one(spark, encode_key_segment(F.col("s")), "a😀é") == "a~D83D~DE00~00E9"
    assert one(spark, encode_key_segment(F.col("s")), "sess-1_A.z") == "sess-1_A.z"
    assert one(spark, encode_key_segment(F.col("s")), "a b:c") == "a~0020b~003Ac"


def test_utf16_units(spark):
    assert one(spark, utf16_units(F.col("s")), "a😀é") == 4
    assert one(spark, utf16_units(F.col("s")), "") == 0


def test_project_slugs(spark):
    slug = project_slug(F.col("s"))
    assert one(spark, slug, "/repo/my-project") == "--repo-my-project--"
    assert one(spark, slug, "/") == "--root--"
    assert one(spark, slug, "C:\\a") == "--C-a--"
    assert one(spark, slug, "a//\\:b") == "--a-b--"
    assert one(spark, slug, "/home/é") == "--home-~00E9--"
    assert one(spark, slug, None) == "_no-cwd"
    assert one(spark, slug, "") is None
    long = one(spark, slug, "/" + "é" * 100)
    assert long.startswith("--~00E9") and len(long) == 251 + 4


def test_truncation_drops_lone_high_surrogate(spark):
    cut = truncate_utf16(F.col("s"), 8192)
    assert len(one(spark, cut, "x" * 10000)) == 8192
    assert one(spark, cut, "short") == "short"
    s = "x" * 8191 + "😀" + "tail"
    assert one(spark, cut, s) == "x" * 8191
    assert one(spark, truncate_utf16(F.col("s"), 3), "ab😀") == "ab"
    assert one(spark, truncate_utf16(F.col("s"), 4), "ab😀c") == "ab😀"


def test_object_keys(spark):
    assert one(spark, segment_name(F.lit(0).cast("bigint"), F.lit(262144).cast("bigint")), None) == "00000000000000-00000000262144.jsonl.zstd"
    assert one(spark, join_key("/pfx/", F.lit("p"), F.lit("s"), F.lit("_manifest.json")), None) == "pfx/p/s/_manifest.json"
    assert one(spark, join_key("", F.lit("p"), F.lit("s"), F.lit("_manifest.json")), None) == "p/s/_manifest.json"
