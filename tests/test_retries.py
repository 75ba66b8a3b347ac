"""Work that runs again after a lost task or at every poll ends with the same files and flags."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trajlake.operators.log import is_json_object
from trajlake.operators.restore import _restore_writer

OLD, REMOTE = b"kept by the user", b"kept by the archive and longer"


@pytest.mark.parametrize(
    "action, before, skip, after, backup",
    [("create", None, 0, REMOTE, None), ("replace", OLD, 0, REMOTE, OLD), ("append", REMOTE[:9], 9, REMOTE, None)],
)
def test_restoring_twice_equals_once(tmp_path, action, before, skip, after, backup):
    target = tmp_path / "session.jsonl.zstd"
    if before is not None:
        target.write_bytes(before)
    rows = {"key": ["k", "k"], "target": [str(target)] * 2, "action": [action] * 2, "skip": [skip] * 2, "content": [REMOTE[:5], REMOTE[5:]]}
    for _ in range(2):
        done = next(iter(_restore_writer(1)(iter([pa.RecordBatch.from_pydict(rows)])))).to_pylist()
        assert [r["outcome"] for r in done] == [action] and target.read_bytes() == after
    others = [p for p in tmp_path.iterdir() if p != target]
    assert [p.read_bytes() for p in others] == ([backup] if backup else [])


def test_only_whole_json_objects_are_valid(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,"}"]}} ', "{}"]
    bad = ["{'a':1}", '{"a":1} junk', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":"x\ny"}', '{"a":', "[1]", "3", "null", "", None]
    rows = spark.createDataFrame([(x,) for x in good + bad], "d string").select(is_json_object(F.col("d")).alias("v")).collect()
    assert [r.v for r in rows] == [True] * len(good) + [False] * len(bad)
