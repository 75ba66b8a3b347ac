"""Delegation chains: roots, depths, dangling parents, cycles and descendant counts."""

from trajlake.operators.headers import canonical_session_headers, session_lineage

HEADERS = "session_id string, type string, version int, created_at bigint, cwd string, parent_session string, seed_length bigint, origin string, delegation_depth int, agent_preset string"


def test_chains(spark):
    rows = [
        ("root", "session", 1, 1, "/w", None, None, None, None, None),
        ("child", "session", 1, 2, "/w", "root", None, "subagent", 1, None),
        ("grand", "session", 1, 3, None, "child", None, "subagent", 2, None),
        ("orphan", "session", 1, 4, "/w", "gone", None, None, None, None),
        ("c1", "session", 1, 5, "/w", "c2", None, None, None, None),
        ("c2", "session", 1, 6, "/w", "c1", None, None, None, None),
        ("grand", "session", 1, 3, None, "child", None, "subagent", 2, None),
    ]
    h = canonical_session_headers(spark.createDataFrame(rows, HEADERS))
    got = {r.session_id: (r.root_id, r.depth, r.dangling, r.cyclic, r.descendants) for r in session_lineage(h).collect()}
    assert got["root"] == ("root", 0, False, False, 2)
    assert got["child"] == ("root", 1, False, False, 1)
    assert got["grand"] == ("root", 2, False, False, 0)
    assert got["orphan"] == ("orphan", 0, True, False, 0)
    assert got["c1"] == ("c2", 1, False, True, 1)
    assert got["c2"] == ("c1", 1, False, True, 1)


def test_canonical_header_picks_earliest_created(spark):
    rows = [
        # The later header has the smaller version; the earliest created one must win.
        ("s1", "session", 1, 10, "/w", None, None, None, None, None),
        ("s1", "session", 0, 20, "/w", None, None, None, None, None),
        # Identical copies collapse; depth defaults to 0 and absent optionals are omitted.
        ("s2", "session", 1, 5, None, "s1", 7, "cli", None, "fast"),
        ("s2", "session", 1, 5, None, "s1", 7, "cli", None, "fast"),
        # The same id under another cwd is another session; text is kept byte-exact.
        ("s2", "session", 0, 6, "C:\\dir \u00e9", None, None, None, 3, None),
    ]
    h = canonical_session_headers(spark.createDataFrame(rows, HEADERS))
    got = {(r.cwd, r.session_id): r for r in h.collect()}
    assert len(got) == 3
    assert (got[("/w", "s1")].version, got[("/w", "s1")].created_at) == (1, 10)
    assert got[(None, "s2")].delegation_depth == 0
    assert got[(None, "s2")].header_line == (
        '{"type":"session","version":1,"id":"s2","createdAt":5,"parentSession":"s1",'
        '"seedLength":7,"origin":"cli","delegationDepth":0,"agentPreset":"fast"}'
    )
    assert got[("C:\\dir \u00e9", "s2")].header_line == (
        '{"type":"session","version":0,"id":"s2","createdAt":6,"cwd":"C:\\\\dir \u00e9","delegationDepth":3}'
    )
