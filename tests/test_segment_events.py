"""Events read from segment objects, however frames and lines are cut."""

import json
import random

import zstandard

from trajlake.functions.log_lines import LineReader
from trajlake.operators.manifests import read_manifests

MANIFESTS = "object_key string, body string, last_modified timestamp"
OBJECTS = "object_key string, content binary, last_modified timestamp"


def frames(data, sizes):
    out, at = b"", 0
    for size in sizes:
        out += zstandard.ZstdCompressor().compress(data[at : at + size])
        at += size
    return out


def read(log, cuts):
    reader, lines = LineReader(), []
    for a, b in zip([0, *cuts], [*cuts, len(log)]):
        lines += reader.feed(log[a:b])
    return lines + list(reader.finish())


def test_lines_do_not_depend_on_the_cuts(monkeypatch):
    monkeypatch.setattr("trajlake.functions.log_lines.READ_BYTES", 7)
    draw = random.Random(1)
    text = "".join(draw.choice(["é", "\n", "ab", "😀"]) for _ in range(500)).encode()
    log = frames(text, [3, 200, 1, 1, 400, len(text)])
    whole = read(log, [])
    assert b"\n".join(line for _, _, line in whole) == text.removesuffix(b"\n") and [n for _, n, _ in whole] == list(range(len(whole)))
    for _ in range(50):
        assert read(log, sorted(draw.choices(range(len(log)), k=draw.randint(1, 9)))) == whole
    torn = read(log[:-3], [])
    assert torn == whole[: len(torn)] or torn[:-1] == whole[: len(torn) - 1]
    assert read(frames(b"a\nb\n", [4]) + b"\0" * 9 + frames(b"c\n", [2]), [5]) == [(0, 0, b"a"), (0, 1, b"b")]


def archive(sessions):
    """Manifests and objects of logs cut at the given bytes."""
    manifests, objects = [], []
    for sid, (log, cuts) in sessions.items():
        segments = []
        for a, b in zip([0, *cuts], [*cuts, len(log)]):
            key = f"p/proj/{sid}/{a:014d}-{b:014d}.jsonl.zstd"
            segments.append({"key": key, "offsetStart": a, "offsetEnd": b, "bytes": b - a})
            objects.append((key, log[a:b], None))
        doc = {"version": 1, "format": {"kind": "jsonl.zstd", "sessionFormatVersion": 0}, "watermark": len(log), "segments": segments}
        manifests.append((f"p/proj/{sid}/_manifest.json", json.dumps(doc), None))
    return manifests, objects
