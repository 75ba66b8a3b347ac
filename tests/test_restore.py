"""Restore decisions for every local state, their effects on disk, and repeat runs."""

import json
import os

import pyarrow as pa
from trajlake.operators.manifests import read_manifests
from trajlake.operators.restore import _restore_writer, assemble_artifacts, plan_session_restore, restore_sessions, restore_summary
from trajlake.plans.archive import select_sessions

MANIFESTS = "object_key string, body string, last_modified timestamp"
OBJECTS = "object_key string, content binary, last_modified timestamp"
ARTIFACTS = "path string, size_bytes bigint, mtime_ns bigint, content binary"

REMOTE = b"0123456789abcdef"


def doc(sid, cuts):
    segs = [{"key": f"p/proj/{sid}/{a:014d}-{b:014d}.jsonl.zstd", "offsetStart": a, "offsetEnd": b, "bytes": b - a, "uploadedAt": "2026-03-01T00:00:00.000Z"} for a, b in cuts]
    return json.dumps({"version": 1, "sessionId": sid, "format": {"kind": "jsonl.zstd", "sessionFormatVersion": 0}, "writerId": "w",
                       "watermark": cuts[-1][1] if cuts else 0, "segments": segs, "updatedAt": "2026-03-01T00:00:00.000Z"})


def setup(spark, root):
    cuts = [(0, 6), (6, 16)]
    sessions = ["absent", "equal", "prefix", "forked", "longer", "empty"]
    rows, objects = [], []
    for sid in sessions:
        c = [] if sid == "empty" else cuts
        rows.append((f"p/proj/{sid}/_manifest.json", doc(sid, c), None))
        for a, b in c:
            objects.append((f"p/proj/{sid}/{a:014d}-{b:014d}.jsonl.zstd", REMOTE[a:b], None))
    rows.append(("p/proj/broken/_manifest.json", doc("broken", cuts), None))
    locals_ = {"equal": REMOTE, "prefix": REMOTE[:4], "forked": b"0123XXXX", "longer": REMOTE + b"more"}
    arts = []
    for sid, data in locals_.items():
        path = os.path.join(root, "proj", sid, "session.jsonl.zstd")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        arts.append((path, len(data), 0, data))
    m = read_manifests(spark.createDataFrame(rows, MANIFESTS), "p")
    return m, spark.createDataFrame(objects, OBJECTS), spark.createDataFrame(arts, ARTIFACTS)


def test_decisions(spark, tmp_path):
    m, objects, arts = setup(spark, str(tmp_path))
    plan = {r.session_id: (r.status, r.bytes) for r in plan_session_restore(m, objects, arts, str(tmp_path)).collect()}
    assert plan == {
        "absent": ("restored", 16), "equal": ("skipped", 16), "prefix": ("appended", 12), "forked": ("conflict", 0),
        "longer": ("conflict", 0), "empty": ("skipped", 0), "broken": ("error", 0),
    }
    forced = {r.session_id: (r.status, r.bytes) for r in plan_session_restore(m, objects, arts, str(tmp_path), force=True).collect()}
    assert forced["forked"] == ("restored", 16) and forced["longer"] == ("restored", 16)
    summary = restore_summary(plan_session_restore(m, objects, arts, str(tmp_path))).first()
    assert (summary.restored, summary.appended, summary.skipped, summary.conflict, summary.error, summary.total, summary.ok) == (1, 1, 2, 2, 1, 7, False)
    digests = {r.session_id: (r.length, r.sha256) for r in assemble_artifacts(m, objects).collect()}
    assert digests["empty"][0] == 0 and digests["equal"][0] == 16 and "broken" not in digests


def test_effects_and_rerun(spark, tmp_path):
    root = str(tmp_path)
    m, objects, arts = setup(spark, root)
    plan = plan_session_restore(m, objects, arts, root, force=True)
    done = {r.session_id: (r.status, r.backup_path) for r in restore_sessions(plan, m, objects, root, 1234).collect()}
    for sid in ("absent", "prefix", "forked", "longer", "equal"):
        with open(os.path.join(root, "proj", sid, "session.jsonl.zstd"), "rb") as f:
            assert f.read() == REMOTE, sid
    assert done["forked"][1].endswith("session.jsonl.zstd.bak-1234")
    with open(done["forked"][1], "rb") as f:
        assert f.read() == b"0123XXXX"
    assert done["absent"][1] is None
    leftovers = [n for d, _, files in os.walk(root) for n in files if ".restore-" in n]
    assert leftovers == []
    again_arts = spark.createDataFrame(
        [(os.path.join(root, "proj", s, "session.jsonl.zstd"), 16, 0, REMOTE) for s in ("absent", "equal", "prefix", "forked", "longer")], ARTIFACTS
    )
    again = {r.session_id: r.status for r in plan_session_restore(m, objects, again_arts, root).collect()}
    assert again["absent"] == again["prefix"] == again["forked"] == "skipped"


def test_a_local_file_that_shrank_is_left_alone(tmp_path):
    target = tmp_path / "session.jsonl.zstd"
    target.write_bytes(b"abc")
    rows = {"key": ["k"], "target": [str(target)], "action": ["append"], "skip": [5], "content": [b"abcdefgh"]}
    done = next(iter(_restore_writer(1)(iter([pa.RecordBatch.from_pydict(rows)])))).to_pylist()
    assert done[0]["outcome"] == "raced" and target.read_bytes() == b"abc" and os.listdir(tmp_path) == [target.name]
