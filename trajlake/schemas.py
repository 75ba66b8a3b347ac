"""Explicit schemas for every table the jobs read or write.

Batch and streaming readers share these, so no job relies on inference.
"""

from pyspark.sql import types as T

AGENT_EVENTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("cwd", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SESSION_HEADERS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("created_at", T.LongType()),
        T.StructField("cwd", T.StringType()),
        T.StructField("parent_session", T.StringType()),
        T.StructField("seed_length", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("delegation_depth", T.IntegerType()),
        T.StructField("agent_preset", T.StringType()),
    ]
)

# Superset of the payload fields of the nine known event types.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("turn", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("provider", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField(
            "chunk",
            T.StructType(
                [
                    T.StructField("type", T.StringType()),
                    T.StructField("index", T.LongType()),
                    T.StructField("text", T.StringType()),
                    T.StructField("argumentsDelta", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "usage",
            T.StructType(
                [
                    T.StructField("inputTokens", T.LongType()),
                    T.StructField("outputTokens", T.LongType()),
                    T.StructField("cacheReadTokens", T.LongType()),
                    T.StructField("cacheWriteTokens", T.LongType()),
                ]
            ),
        ),
        T.StructField("callId", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("arguments", T.StringType()),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("role", T.StringType()),
                    T.StructField(
                        "content",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("toolCallId", T.StringType()),
                                    T.StructField("isError", T.BooleanType()),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "error",
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("code", T.StringType())]
            ),
        ),
        T.StructField("reason", T.StructType([T.StructField("kind", T.StringType())])),
    ]
)

LOCAL_ARTIFACTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("mtime_ns", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

STORED_OBJECTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

ARCHIVE_MANIFESTS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

SHIP_PROGRESS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("project_dir", T.StringType()),
        T.StructField("uploaded_offset", T.LongType()),
        T.StructField("last_size", T.LongType()),
        T.StructField("last_mtime_ns", T.LongType()),
        T.StructField("dormant", T.BooleanType()),
        T.StructField("conflicted", T.BooleanType()),
    ]
)

ARTIFACT_OBSERVATIONS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("mtime_ns", T.LongType()),
    ]
)

# Manifest document as stored (camelCase JSON).
MANIFEST_DOC = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField(
            "format",
            T.StructType(
                [
                    T.StructField("kind", T.StringType()),
                    T.StructField("sessionFormatVersion", T.LongType()),
                ]
            ),
        ),
        T.StructField("writerId", T.StringType()),
        T.StructField("watermark", T.LongType()),
        T.StructField(
            "segments",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("offsetStart", T.LongType()),
                        T.StructField("offsetEnd", T.LongType()),
                        T.StructField("bytes", T.LongType()),
                        T.StructField("uploadedAt", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("updatedAt", T.StringType()),
    ]
)

SEGMENT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("offset_start", T.LongType()),
        T.StructField("offset_end", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

LOG_GROWTH = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("kept_bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("mtime_ns", T.LongType()),
    ]
)

MACHINE_LOGS = T.StructType(
    [
        T.StructField("machine", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("mtime_ns", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

TABLES = {
    "agent_events": AGENT_EVENTS,
    "session_headers": SESSION_HEADERS,
    "local_artifacts": LOCAL_ARTIFACTS,
    "stored_objects": STORED_OBJECTS,
    "archive_manifests": ARCHIVE_MANIFESTS,
    "ship_progress": SHIP_PROGRESS,
    "artifact_observations": ARTIFACT_OBSERVATIONS,
    "log_growth": LOG_GROWTH,
    "machine_logs": MACHINE_LOGS,
}
