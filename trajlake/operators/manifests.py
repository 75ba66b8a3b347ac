"""Archive manifests: parsing, validation, reconciliation and merging.

A manifest is one JSON document per session listing the segments shipped
so far. Every check here works on one manifest row (higher-order functions
over its segment array) or joins manifests with object listings on keys, so
the work is spread over manifests and objects, never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from trajlake import ARCHIVE_KEY
from trajlake import schemas
from trajlake.functions.joins import join_on
from trajlake.functions.text import encode_key_segment

MANIFEST_NAME = "_manifest.json"
FORMAT_KIND = "jsonl.zstd"
MANIFEST_VERSION = 1
SESSION_FORMAT_VERSION = 0


def _js(c: Column) -> Column:
    """A value as JavaScript's String() would print it; null reads 'undefined'."""
    return F.coalesce(c.cast("string"), F.lit("undefined"))


def manifest_key_parts(key: Column, prefix: str) -> tuple[Column, Column, Column]:
    """(matches, project_dir, session_id) of a key ``prefix/project/session/_manifest.json``."""
    parts = F.split(key, "/")
    n = F.size(parts)
    clean = prefix.strip("/")
    want = len(clean.split("/")) + 3 if clean else 3
    head = F.array_join(F.slice(parts, 1, F.greatest(n - 3, F.lit(1))), "/")
    matches = (n == want) & (F.element_at(parts, -1) == MANIFEST_NAME)
    if clean:
        matches = matches & (head == clean)
    return matches, F.element_at(parts, -3), F.element_at(parts, -2)


def read_manifests(manifests: DataFrame, prefix: str) -> DataFrame:
    """Parse every manifest at ``prefix/project/session/_manifest.json``.

    Unreadable bodies stay as rows with ``error`` set: 'invalid JSON', 'not
    an object' or 'unsupported version N'. Segments keep their array order
    and duplicates.
    """
    matches, project, session = manifest_key_parts(F.col("object_key"), prefix)
    m = manifests.filter(matches).select(
        F.col("object_key").alias("key"), project.alias("project_dir"), session.alias("session_id"), "body"
    )
    parsed_ok = F.try_parse_json("body").isNotNull()
    is_obj = F.json_object_keys("body").isNotNull()
    version_text = F.get_json_object("body", "$.version")
    error = (
        F.when(~parsed_ok, F.lit("invalid JSON"))
        .when(~is_obj, F.lit("not an object"))
        .when(F.coalesce(version_text != F.lit(str(MANIFEST_VERSION)), F.lit(True)),
              F.concat(F.lit("unsupported version "), _js(version_text)))
    )
    m = m.withColumn("error", error).withColumn("_d", F.when(F.col("error").isNull(), F.from_json("body", schemas.MANIFEST_DOC)))
    d = F.col("_d")
    segments = F.transform(
        d["segments"],
        lambda s: F.struct(
            s["key"].alias("key"),
            s["offsetStart"].alias("offset_start"),
            s["offsetEnd"].alias("offset_end"),
            s["bytes"].alias("bytes"),
            F.try_to_timestamp(s["uploadedAt"]).alias("uploaded_at"),
        ),
    )
    return m.select(
        "key", "project_dir", "session_id",
        d["version"].cast("int").alias("version"),
        d["format"]["kind"].alias("kind"),
        d["format"]["sessionFormatVersion"].cast("int").alias("session_format_version"),
        d["writerId"].alias("writer_id"),
        d["watermark"].alias("watermark"),
        F.when(F.col("error").isNull(), F.coalesce(segments, F.array().cast(T.ArrayType(schemas.SEGMENT)))).alias("segments"),
        F.try_to_timestamp(d["updatedAt"]).alias("updated_at"),
        "error",
    )


def select_sessions(manifests_read: DataFrame, ids: DataFrame) -> DataFrame:
    """Manifests whose session folder equals a given id, raw or encoded.

    ``ids`` has columns ``pos`` (list order) and ``id``. Both forms are
    equi-joined, so a long id list is a join, not a filter.
    """
    forms = ids.select("pos", "id", F.col("id").alias("form")).unionByName(
        ids.select("pos", "id", encode_key_segment(F.col("id")).alias("form"))
    )
    m = manifests_read.select("key", "project_dir", "session_id")
    hit = m.join(forms, m["session_id"] == forms["form"], "inner")
    return hit.groupBy("key", "project_dir", "session_id").agg(F.min_by("id", "pos").alias("matched_id"))


def check_manifest_format(readable: DataFrame, session_format_version: int = SESSION_FORMAT_VERSION) -> DataFrame:
    """Format errors of readable manifests: a foreign kind, then a foreign session format."""
    error = (
        F.when(F.coalesce(F.col("kind") != FORMAT_KIND, F.lit(True)), F.concat(F.lit("unsupported artifact format "), _js(F.col("kind"))))
        .when(F.coalesce(F.col("session_format_version") != session_format_version, F.lit(True)),
              F.concat(F.lit("unsupported session format version "), _js(F.col("session_format_version")), F.lit(f" (expected {session_format_version})")))
    )
    return readable.filter(F.col("error").isNull()).select("key", error.alias("error"))


def _neq(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(True))


def check_segment_tiling(readable: DataFrame) -> DataFrame:
    """First tiling fault of each manifest, walking segments in array order."""
    init = F.struct(
        F.lit(0).cast("bigint").alias("expected"),
        F.lit(None).cast("string").alias("error"),
        F.lit(None).cast("int").alias("bad_pos"),
        F.lit(0).alias("i"),
    )

    def step(acc, s):
        gap = _neq(s["offset_start"], acc["expected"])
        bad_len = _neq(s["bytes"], s["offset_end"] - s["offset_start"])
        i = acc["i"]
        err = (
            F.when(acc["error"].isNotNull(), acc["error"])
            .when(gap, F.concat(F.lit("segment "), i.cast("string"), F.lit(" starts at "), _js(s["offset_start"]),
                                F.lit(", expected "), _js(acc["expected"])))
            .when(bad_len, F.concat(F.lit("segment "), i.cast("string"), F.lit(" length mismatch")))
        )
        return F.struct(
            F.when(acc["error"].isNull() & ~gap & ~bad_len, s["offset_end"]).otherwise(acc["expected"]).alias("expected"),
            err.alias("error"),
            F.when(acc["error"].isNotNull(), acc["bad_pos"]).when(gap | bad_len, i).alias("bad_pos"),
            (i + 1).alias("i"),
        )

    walked = readable.filter(F.col("error").isNull()).select("key", "watermark", F.aggregate("segments", init, step).alias("_w"))
    w = F.col("_w")
    error = F.coalesce(
        w["error"],
        F.when(_neq(F.col("watermark"), w["expected"]),
               F.concat(F.lit("watermark "), _js(F.col("watermark")), F.lit(" does not match end "), _js(w["expected"]))),
    )
    return walked.select("key", error.alias("error"), w["bad_pos"].alias("bad_pos"))


def object_sizes(stored: DataFrame) -> DataFrame:
    """Key and byte length of every stored object."""
    return stored.select(F.col("object_key"), F.octet_length("content").cast("bigint").alias("stored_bytes"))


def verify_segment_objects(readable: DataFrame, stored: DataFrame) -> DataFrame:
    """Segment entries whose object is missing or has another size."""
    entries = readable.filter(F.col("error").isNull()).select("key", F.posexplode("segments").alias("pos", "s")).select(
        "key", F.col("pos").cast("int").alias("pos"), F.col("s.key").alias("segment_key"), F.col("s.bytes").alias("listed_bytes")
    )
    sizes = object_sizes(stored)
    j = entries.join(sizes, entries["segment_key"] == sizes["object_key"], "left")
    problem = F.when(F.col("object_key").isNull(), F.lit("missing")).when(_neq(F.col("stored_bytes"), F.col("listed_bytes")), F.lit("size"))
    return j.select("key", "pos", "segment_key", problem.alias("problem"), "listed_bytes", "stored_bytes").filter(F.col("problem").isNotNull())


def audit_archive_integrity(manifests_read: DataFrame, stored: DataFrame, session_format_version: int = SESSION_FORMAT_VERSION) -> DataFrame:
    """First problem of every manifest, checked in order: json, version, kind, format, tiling, objects."""
    readable = manifests_read.filter(F.col("error").isNull())
    fmt = check_manifest_format(readable, session_format_version).select("key", F.col("error").alias("_fmt"))
    tiling = check_segment_tiling(readable).select("key", F.col("error").alias("_tile"))
    size = F.concat(F.lit(" is "), F.col("stored_bytes").cast("string"), F.lit(" bytes, manifest says "), _js(F.col("listed_bytes")))
    fault = F.concat(F.lit("segment "), _js(F.col("segment_key")), F.when(F.col("problem") == "missing", " is missing").otherwise(size))
    objs = verify_segment_objects(readable, stored).groupBy("key").agg(F.min_by(fault, "pos").alias("_obj"))
    j = manifests_read.select("key", "project_dir", "session_id", "kind", F.col("error").alias("_read")).join(fmt, "key", "left").join(tiling, "key", "left").join(objs, "key", "left")
    read_check = F.when(F.col("_read").startswith("unsupported version"), F.lit("version")).otherwise(F.lit("json"))
    fmt_check = F.when(_neq(F.col("kind"), F.lit(FORMAT_KIND)), F.lit("kind")).otherwise(F.lit("format"))
    check = (
        F.when(F.col("_read").isNotNull(), read_check)
        .when(F.col("_fmt").isNotNull(), fmt_check)
        .when(F.col("_tile").isNotNull(), F.lit("tiling"))
        .when(F.col("_obj").isNotNull(), F.lit("objects"))
    )
    error = F.coalesce("_read", "_fmt", "_tile", "_obj")
    return j.select("key", "project_dir", "session_id", check.alias("check"), error.alias("error"))


def distinct_progress(progress: DataFrame) -> DataFrame:
    """One progress row per session (repeated rows are copies)."""
    return progress.dropDuplicates(ARCHIVE_KEY)


def reconcile_watermarks(progress: DataFrame, manifests_read: DataFrame, writer_id: str) -> DataFrame:
    """Resume offset per session: a readable manifest's watermark wins either way."""
    p = distinct_progress(progress).select(*ARCHIVE_KEY, "uploaded_offset", F.col("conflicted").alias("_conf"))
    m = manifests_read.select(
        *ARCHIVE_KEY, F.col("watermark").alias("_wm"), F.col("writer_id").alias("_writer"),
        F.col("error").alias("_err"), F.lit(True).alias("_has_m"),
    )
    m = m.dropDuplicates(ARCHIVE_KEY)
    j = join_on(p, m, ARCHIVE_KEY, "full")
    manifest_ok = F.coalesce(F.col("_has_m"), F.lit(False)) & F.col("_err").isNull()
    resume = F.when(manifest_ok, F.coalesce(F.col("_wm"), F.lit(0))).otherwise(F.coalesce(F.col("uploaded_offset"), F.lit(0)))
    changed = resume != F.coalesce(F.col("uploaded_offset"), F.lit(0))
    return j.select(
        *ARCHIVE_KEY,
        "uploaded_offset",
        F.when(manifest_ok, F.col("_wm")).alias("watermark"),
        resume.cast("bigint").alias("resume_offset"),
        changed.alias("changed"),
        F.when(changed, F.lit(False)).otherwise(F.coalesce(F.col("_conf"), F.lit(False))).alias("conflicted"),
        (manifest_ok & F.coalesce(F.col("_writer") != writer_id, F.lit(True))).alias("foreign"),
    )


def merge_manifests(readable: DataFrame, new_segments: DataFrame, writer_id: str) -> DataFrame:
    """Upsert newly shipped segments into manifests.

    ``new_segments`` has ``project_dir, session_id, key, offset_start,
    offset_end, bytes, uploaded_at`` and an ``arrival`` order. Existing
    segments keep their order; a new one is appended unless an entry with
    its offset_start exists (earlier arrivals win); the watermark is the
    maximum of the old one and every new end, duplicates included. The
    owner never changes; a new manifest takes ``writer_id``.
    """
    old = readable.filter(F.col("error").isNull()).select(*ARCHIVE_KEY, "writer_id", "watermark", "segments").dropDuplicates(ARCHIVE_KEY)
    old_starts = old.select(*ARCHIVE_KEY, F.explode("segments.offset_start").alias("offset_start")).distinct()
    firsts = new_segments.groupBy(*ARCHIVE_KEY, "offset_start").agg(
        F.min_by(F.struct("arrival", "key", "offset_end", "bytes", "uploaded_at"), "arrival").alias("_s")
    )
    fresh = firsts.join(old_starts, [*ARCHIVE_KEY, "offset_start"], "left_anti")
    added = fresh.groupBy(*ARCHIVE_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_s.arrival").alias("arrival"), F.col("offset_start")))),
            lambda x: x["offset_start"],
        ).alias("_added")
    )
    ends = new_segments.groupBy(*ARCHIVE_KEY).agg(F.max("offset_end").alias("_new_end"))
    j = old.join(added, ARCHIVE_KEY, "full").join(ends, ARCHIVE_KEY, "full")
    starts = F.concat(F.coalesce(F.col("segments.offset_start"), F.array().cast("array<bigint>")), F.coalesce(F.col("_added"), F.array().cast("array<bigint>")))
    return j.select(
        *ARCHIVE_KEY,
        F.coalesce(F.col("writer_id"), F.lit(writer_id)).alias("writer_id"),
        F.greatest(F.coalesce(F.col("watermark"), F.lit(0)), F.coalesce(F.col("_new_end"), F.lit(0))).cast("bigint").alias("watermark"),
        starts.alias("segment_starts"),
        F.size(starts).alias("n_segments"),
    )


def orphan_segment_objects(stored: DataFrame, readable: DataFrame) -> DataFrame:
    """Segment objects no readable manifest lists."""
    listed = readable.filter(F.col("error").isNull()).select(F.explode("segments.key").alias("object_key")).distinct()
    seg = stored.filter(F.col("object_key").endswith(".jsonl.zstd")).select(
        "object_key", F.octet_length("content").cast("bigint").alias("bytes"), "last_modified"
    )
    return seg.join(listed, "object_key", "left_anti")


def _project_folder(key: Column) -> Column:
    parts = F.split(key, "/")
    return F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 2, F.lit(1))), "/")


def storage_per_project(manifests_read: DataFrame, stored: DataFrame, audit: DataFrame) -> DataFrame:
    """Sessions, faulty manifests, listed and stored bytes per project folder."""
    m = manifests_read.select("key", "project_dir", _project_folder(F.col("key")).alias("_folder"), "error", "segments")
    faulty = audit.select("key", F.col("error").isNotNull().alias("_faulty"))
    per = m.join(faulty, "key", "left").groupBy("_folder", "project_dir").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce(F.col("_faulty"), F.lit(False))).cast("bigint").alias("faulty"),
        F.sum(F.when(F.col("error").isNull(), F.aggregate(F.coalesce(F.col("segments.bytes"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, b: a + F.coalesce(b, F.lit(0)))))
        .cast("bigint").alias("listed_bytes"),
    )
    st = stored.select(_project_folder(F.col("object_key")).alias("_folder"), F.octet_length("content").cast("bigint").alias("b")).groupBy("_folder").agg(F.sum("b").alias("stored_bytes"))
    j = per.join(st, "_folder", "left")
    return j.select("project_dir", "sessions", "faulty", F.coalesce("listed_bytes", F.lit(0)).cast("bigint").alias("listed_bytes"),
                    F.coalesce("stored_bytes", F.lit(0)).cast("bigint").alias("stored_bytes"))


def artifact_key_parts(path: Column) -> tuple[Column, Column]:
    """(project_dir, session_id) of a path ``root/project/session/session.jsonl.zstd``."""
    parts = F.split(path, "/")
    return F.element_at(parts, -3), F.element_at(parts, -2)


def ship_status(progress: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Tracked, dormant and conflicted sessions, lag in bytes and the conflict list."""
    project, session = artifact_key_parts(F.col("path"))
    sizes = artifacts.select(project.alias("project_dir"), session.alias("session_id"), "size_bytes").groupBy(*ARCHIVE_KEY).agg(F.max("size_bytes").alias("size_bytes"))
    p = join_on(distinct_progress(progress), sizes, ARCHIVE_KEY, "left")
    conflicted = F.col("conflicted")
    lag = F.when(~conflicted, F.greatest(F.coalesce(F.col("size_bytes"), F.lit(0)) - F.col("uploaded_offset"), F.lit(0)))
    return p.agg(
        F.count(F.lit(1)).alias("tracked"),
        F.count_if(F.col("dormant") & ~conflicted).cast("bigint").alias("dormant"),
        F.count_if(conflicted).cast("bigint").alias("conflicted"),
        F.coalesce(F.sum(lag), F.lit(0)).cast("bigint").alias("lag_bytes"),
        F.sort_array(F.collect_list(F.when(conflicted, F.concat_ws("/", "project_dir", "session_id")))).alias("conflicts"),
    )
