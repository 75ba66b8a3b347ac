"""Session headers: canonical header lines, archive keys and delegation chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trajlake import SESSION_KEY
from trajlake.functions.joins import join_on
from trajlake.functions.text import encode_key_segment, join_key, project_slug
from trajlake.session import cut_lineage

# Header fields in pick order: the earliest created header wins, the rest only break ties.
HEADER_FIELDS = ["created_at", "version", "parent_session", "seed_length", "origin", "delegation_depth", "agent_preset"]


def header_line(version, session_id, created_at, cwd, parent, seed_length, origin, depth, preset) -> F.Column:
    """The JSON header line, absent optional fields omitted, keys in file order."""
    return F.to_json(
        F.struct(
            F.lit("session").alias("type"),
            version.alias("version"),
            session_id.alias("id"),
            created_at.alias("createdAt"),
            cwd.alias("cwd"),
            parent.alias("parentSession"),
            seed_length.alias("seedLength"),
            origin.alias("origin"),
            F.coalesce(depth, F.lit(0)).alias("delegationDepth"),
            preset.alias("agentPreset"),
        )
    )


def canonical_session_headers(headers: DataFrame) -> DataFrame:
    """One header per (cwd, session_id): the earliest created, copies collapsed.

    Ties on ``created_at`` are broken by the remaining fields, so the pick is
    deterministic. The aggregation is partial, so repeated deliveries of a
    header shrink before the shuffle.
    """
    picked = headers.groupBy(*SESSION_KEY).agg(F.min(F.struct(*HEADER_FIELDS)).alias("_h"))
    h = {c: F.col(f"_h.{c}") for c in HEADER_FIELDS}
    return picked.select(
        *SESSION_KEY,
        h["version"].alias("version"),
        h["created_at"].alias("created_at"),
        h["parent_session"].alias("parent_session"),
        h["seed_length"].alias("seed_length"),
        h["origin"].alias("origin"),
        F.coalesce(h["delegation_depth"], F.lit(0)).alias("delegation_depth"),
        h["agent_preset"].alias("agent_preset"),
        header_line(
            h["version"], F.col("session_id"), h["created_at"], F.col("cwd"), h["parent_session"],
            h["seed_length"], h["origin"], h["delegation_depth"], h["agent_preset"],
        ).alias("header_line"),
    )


def archive_folder() -> tuple[F.Column, F.Column, F.Column]:
    """A session's project folder, its encoded id, and why it has neither.

    An empty cwd has no project folder and ids ``.`` and ``..`` would escape
    their folder.
    """
    error = (
        F.when(F.col("cwd") == "", F.lit("empty cwd"))
        .when(F.col("session_id").isin(".", ".."), F.lit("unsafe id"))
    )
    ok = error.isNull()
    return F.when(ok, project_slug(F.col("cwd"))), F.when(ok, encode_key_segment(F.col("session_id"))), error


def archive_keys(sessions: DataFrame, prefix: str) -> DataFrame:
    """Project folder, encoded id and object keys of every session, or the reason why it has none."""
    project, encoded, error = archive_folder()
    ok = error.isNull()
    return sessions.select(
        *SESSION_KEY,
        project.alias("project_dir"),
        encoded.alias("encoded_id"),
        F.when(ok, join_key(prefix, project, encoded, F.lit("_manifest.json"))).alias("manifest_key"),
        F.when(ok, F.concat_ws("/", project, encoded)).alias("artifact_dir"),
        error.alias("error"),
    )


def _node(cwd, sid) -> F.Column:
    return F.concat_ws("\u0001", F.coalesce(F.concat(F.lit("c"), cwd), F.lit("n")), sid)


def session_lineage(canonical: DataFrame) -> DataFrame:
    """Root ancestor, depth and descendant count of every header.

    A parent id resolves to its earliest-created header (then the smallest
    cwd, nulls first). All chains are walked together, one parent link per
    round, each round a join of the unfinished walks with the parent edges;
    the frontier is checkpointed every round so the plan stays short. A walk
    stops at a session with no parent, at a parent id with no header
    (``dangling``) or at a repeat (``cyclic``). Descendants are counted from
    the visited paths.
    """
    nodes = canonical.select(*SESSION_KEY, "created_at", "parent_session", _node(F.col("cwd"), F.col("session_id")).alias("node"))
    resolve = nodes.groupBy("session_id").agg(
        F.min(F.struct("created_at", F.col("cwd").isNotNull().alias("has_cwd"), "cwd", "node")).alias("_p")
    ).select(F.col("session_id").alias("parent_session"), F.col("_p.node").alias("parent_node"))
    edges = nodes.join(resolve, "parent_session", "left").select(
        "node",
        "session_id",
        "parent_node",
        (F.col("parent_session").isNotNull() & F.col("parent_node").isNull()).alias("to_missing"),
    )
    frontier = nodes.select(
        *SESSION_KEY,
        F.col("node").alias("cur"),
        F.col("session_id").alias("cur_id"),
        F.lit(0).alias("depth"),
        F.array(F.col("node")).alias("path"),
    )
    frontier = cut_lineage(frontier)
    finished = []
    while True:
        step = frontier.join(edges.withColumnRenamed("node", "cur").drop("session_id"), "cur", "left")
        stop_root = F.col("parent_node").isNull() & ~F.coalesce(F.col("to_missing"), F.lit(False))
        stop_missing = F.coalesce(F.col("to_missing"), F.lit(False))
        stop_cycle = F.col("parent_node").isNotNull() & F.array_contains(F.col("path"), F.col("parent_node"))
        done = step.filter(stop_root | stop_missing | stop_cycle).select(
            *SESSION_KEY,
            F.col("cur_id").alias("root_id"),
            F.col("depth").cast("int").alias("depth"),
            stop_missing.alias("dangling"),
            stop_cycle.alias("cyclic"),
            "path",
        )
        finished.append(cut_lineage(done))
        ahead = step.filter(~(stop_root | stop_missing | stop_cycle)).join(
            edges.select(F.col("node").alias("parent_node"), F.col("session_id").alias("next_id")), "parent_node"
        )
        frontier = cut_lineage(
            ahead.select(
                *SESSION_KEY,
                F.col("parent_node").alias("cur"),
                F.col("next_id").alias("cur_id"),
                (F.col("depth") + 1).alias("depth"),
                F.concat(F.col("path"), F.array(F.col("parent_node"))).alias("path"),
            )
        )
        if frontier.isEmpty():
            break
    walks = finished[0]
    for more in finished[1:]:
        walks = walks.unionByName(more)
    passed = (
        walks.select(F.explode(F.slice(F.col("path"), 2, 1 << 30)).alias("node"))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    out = walks.withColumn("node", _node(F.col("cwd"), F.col("session_id"))).join(passed, "node", "left")
    return out.select(
        *SESSION_KEY, "root_id", "depth", "dangling", "cyclic",
        F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants"),
    )


def with_headers(df: DataFrame, canonical: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join header fields onto rows keyed by session."""
    return join_on(df, canonical.select(*SESSION_KEY, *cols), SESSION_KEY, "left")
