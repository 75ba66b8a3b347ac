"""Manifest parsing, validation order, tiling, merging and reconciliation."""

import json

from trajlake.operators.manifests import (
    audit_archive_integrity, check_manifest_format, check_segment_tiling, merge_manifests, read_manifests,
    reconcile_watermarks, verify_segment_objects,
)

MANIFESTS = "object_key string, body string, last_modified timestamp"
OBJECTS = "object_key string, content binary, last_modified timestamp"
PROGRESS = "session_id string, project_dir string, uploaded_offset bigint, last_size bigint, last_mtime_ns bigint, dormant boolean, conflicted boolean"


def doc(segments, watermark=None, **kw):
    d = {"version": 1, "sessionId": "s", "format": {"kind": "jsonl.zstd", "sessionFormatVersion": 0}, "writerId": "w1",
         "watermark": watermark if watermark is not None else (segments[-1][1] if segments else 0),
         "segments": [{"key": f"p/proj/s/{a}-{b}", "offsetStart": a, "offsetEnd": b, "bytes": b - a, "uploadedAt": "2026-03-01T00:00:00.000Z"} for a, b in segments],
         "updatedAt": "2026-03-01T00:00:00.000Z"}
    d.update(kw)
    return json.dumps(d, indent=2)


def manifests(spark, bodies):
    rows = [(f"p/proj/{sid}/_manifest.json", body, None) for sid, body in bodies.items()]
    rows.append(("p/proj/deep/er/_manifest.json", doc([]), None))
    rows.append(("p/proj/x/other.json", doc([]), None))
    return read_manifests(spark.createDataFrame(rows, MANIFESTS), "p")


def test_read_errors_and_keys(spark):
    m = manifests(spark, {"ok": doc([(0, 5)]), "bad": '{"version": 1', "arr": "[1]", "v2": doc([], version=2)})
    got = {r.session_id: r.error for r in m.collect()}
    assert got == {"ok": None, "bad": "invalid JSON", "arr": "not an object", "v2": "unsupported version 2"}
    ok = [r for r in m.collect() if r.session_id == "ok"][0]
    assert ok.project_dir == "proj" and ok.segments[0].offset_end == 5 and ok.segments[0].uploaded_at is not None


def test_format_checks(spark):
    m = manifests(spark, {
        "kind": doc([], format={"kind": "JSONL.zstd", "sessionFormatVersion": 0}),
        "fmt": doc([], format={"kind": "jsonl.zstd", "sessionFormatVersion": 1}),
        "ok": doc([]),
    })
    got = {r.key.split("/")[2]: r.error for r in check_manifest_format(m).collect()}
    assert got == {"kind": "unsupported artifact format JSONL.zstd", "fmt": "unsupported session format version 1 (expected 0)", "ok": None}


def test_tiling_in_array_order(spark):
    m = manifests(spark, {
        "gap": doc([(0, 5), (6, 9)]),
        "order": doc([(5, 9), (0, 5)], watermark=9),
        "len": json.dumps({**json.loads(doc([(0, 5)])), "segments": [{"key": "k", "offsetStart": 0, "offsetEnd": 5, "bytes": 4}]}),
        "wm": doc([(0, 5)], watermark=15),
        "empty": doc([], watermark=0),
        "ok": doc([(0, 5), (5, 9)]),
    })
    got = {r.key.split("/")[2]: (r.error, r.bad_pos) for r in check_segment_tiling(m).collect()}
    assert got == {
        "gap": ("segment 1 starts at 6, expected 5", 1),
        "order": ("segment 0 starts at 5, expected 0", 0),
        "len": ("segment 0 length mismatch", 0),
        "wm": ("watermark 15 does not match end 5", None),
        "empty": (None, None),
        "ok": (None, None),
    }


def test_objects_and_audit_order(spark):
    m = manifests(spark, {"ok": doc([(0, 3), (3, 5)]), "missing": doc([(0, 3)]), "size": doc([(0, 3)]), "v2": doc([], version=2)})
    objects = spark.createDataFrame([
        ("p/proj/s/0-3", b"abc", None), ("p/proj/s/3-5", b"de", None),
    ], OBJECTS)
    # Manifests of different sessions share segment keys here; only the key matters to the check.
    v = {(r.key.split("/")[2], r.pos): r.problem for r in verify_segment_objects(m, objects).collect()}
    assert v == {}
    objects2 = spark.createDataFrame([("p/proj/s/0-3", b"ab", None)], OBJECTS)
    v2 = {(r.key.split("/")[2], r.pos): (r.problem, r.stored_bytes) for r in verify_segment_objects(m, objects2).collect()}
    assert v2[("ok", 1)] == ("missing", None) and v2[("ok", 0)] == ("size", 2)
    audit = {r.session_id: (r.check, r.error) for r in audit_archive_integrity(m, objects2).collect()}
    assert audit["v2"] == ("version", "unsupported version 2")
    assert audit["missing"] == ("objects", "segment p/proj/s/0-3 is 2 bytes, manifest says 3")
    gone = audit_archive_integrity(m, spark.createDataFrame([], OBJECTS)).filter("session_id = 'ok'").first()
    assert (gone.check, gone.error) == ("objects", "segment p/proj/s/0-3 is missing")


def test_merge_is_idempotent(spark):
    m = manifests(spark, {"a": doc([(0, 5)])})
    new = spark.createDataFrame([
        ("proj", "a", "k0", 0, 5, 5, None, 1), ("proj", "a", "k1", 5, 9, 4, None, 2), ("proj", "a", "k1b", 5, 8, 3, None, 3),
        ("proj", "n", "k", 0, 4, 4, None, 1),
    ], "project_dir string, session_id string, key string, offset_start bigint, offset_end bigint, bytes bigint, uploaded_at timestamp, arrival bigint")
    got = {r.session_id: (r.writer_id, r.watermark, list(r.segment_starts)) for r in merge_manifests(m, new, "me").collect() if r.session_id in ("a", "n")}
    assert got == {"a": ("w1", 9, [0, 5]), "n": ("me", 4, [0])}


def test_reconcile(spark):
    m = manifests(spark, {"ahead": doc([(0, 10)]), "behind": doc([(0, 4)]), "broken": '{"x'})
    p = spark.createDataFrame([
        ("ahead", "proj", 5, 0, 0, False, True), ("behind", "proj", 8, 0, 0, False, True), ("broken", "proj", 7, 0, 0, False, True),
        ("only", "proj", 3, 0, 0, False, False),
    ], PROGRESS)
    got = {r.session_id: (r.resume_offset, r.changed, r.conflicted, r.foreign) for r in reconcile_watermarks(p, m, "w1").collect()}
    assert got["ahead"] == (10, True, False, False)
    assert got["behind"] == (4, True, False, False)
    assert got["broken"] == (7, False, True, False)
    assert got["only"] == (3, False, False, False)
    assert reconcile_watermarks(p, m, "other").filter("session_id = 'ahead'").first().foreign
