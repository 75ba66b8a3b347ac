"""DuckDB statements of what some jobs return, used to cross-check them.

Each constant is standalone SQL over views named like the tables. They
state results, not plans: windows over whole sessions are fine here
because they only run on test-sized data.
"""

# The deduplicated log: earliest received copy per (cwd, session_id, seq),
# valid payloads (then those with a time) first among copies received at the same instant.
EVENT_LOG_SQL = """
WITH t AS (
  SELECT *, CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS is_obj
  FROM agent_events
)
SELECT cwd, session_id, seq, time, type, data, timezone('UTC', received_at) AS received_at, coalesce(is_obj, false) AS valid, n_copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY cwd, session_id, seq
                               ORDER BY received_at, coalesce(is_obj, false) DESC, time IS NULL, time, type, data) AS rn,
         count(*) OVER (PARTITION BY cwd, session_id, seq) AS n_copies
  FROM t
) WHERE rn = 1
"""

# Holes in each session's seq numbering.
SEQ_GAPS_SQL = """
SELECT cwd, session_id, after_seq, before_seq, before_seq - after_seq - 1 AS missing
FROM (
  SELECT cwd, session_id, seq AS before_seq,
         lag(seq) OVER (PARTITION BY cwd, session_id ORDER BY seq) AS after_seq
  FROM (SELECT DISTINCT cwd, session_id, seq FROM agent_events)
) WHERE before_seq - after_seq > 1
"""

# Kept and dropped events per session when only the newest 10000 stay.
BACKLOG_CAP_SQL = """
SELECT cwd, session_id,
       count(*) FILTER (WHERE rn <= 10000) AS kept,
       count(*) FILTER (WHERE rn > 10000) AS dropped,
       min(seq) FILTER (WHERE rn <= 10000) AS min_kept_seq
FROM (
  SELECT cwd, session_id, seq, row_number() OVER (PARTITION BY cwd, session_id ORDER BY seq DESC) AS rn
  FROM (SELECT DISTINCT cwd, session_id, seq FROM agent_events)
) GROUP BY cwd, session_id
"""

# Raw rows, kept events and invalid payloads per UTC day and type.
EVENT_TYPE_COUNTS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END AS is_obj
  FROM agent_events
), log AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cwd, session_id, seq
                                 ORDER BY received_at, coalesce(is_obj, false) DESC, time IS NULL, time, type, data) AS rn
    FROM t) WHERE rn = 1
), r AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, type, count(*) AS raw_rows FROM agent_events GROUP BY 1, 2
), e AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, type, count(*) AS events,
         count(*) FILTER (WHERE NOT coalesce(is_obj, false)) AS invalid
  FROM log GROUP BY 1, 2
)
SELECT coalesce(r.day, e.day) AS day, coalesce(r.type, e.type) AS type,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(events, 0) AS events, coalesce(invalid, 0) AS invalid
FROM r FULL JOIN e ON r.day = e.day AND r.type IS NOT DISTINCT FROM e.type
"""

# Rows that arrive at or below the greatest seq already received for their session.
LATE_EVENTS_SQL = """
WITH r AS (
  SELECT cwd, session_id, seq, received_at,
         row_number() OVER (PARTITION BY cwd, session_id, seq ORDER BY received_at) AS copy
  FROM agent_events
), s AS (
  SELECT *, max(seq) OVER (PARTITION BY cwd, session_id ORDER BY received_at, seq, copy
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_seq
  FROM r
), f AS (
  SELECT cwd, session_id, seq, min(received_at) AS first_at FROM agent_events GROUP BY cwd, session_id, seq
)
SELECT s.cwd, s.session_id, s.seq, timezone('UTC', s.received_at) AS received_at,
       CASE WHEN s.copy > 1 THEN 'duplicate' ELSE 'out_of_order' END AS kind,
       s.max_seen_seq,
       CAST(floor((epoch_us(s.received_at) - epoch_us(f.first_at)) / 1000) AS BIGINT) AS delay_ms
FROM s JOIN f ON s.cwd IS NOT DISTINCT FROM f.cwd AND s.session_id = f.session_id AND f.seq = s.max_seen_seq
WHERE s.seq <= s.max_seen_seq
"""

# Part numbering: events numbered per session in seq order, batches of 100.
PART_ASSIGNMENT_SQL = """
WITH n AS (
  SELECT cwd, session_id, seq,
         (row_number() OVER (PARTITION BY cwd, session_id ORDER BY seq) - 1) // 100 AS part_no
  FROM (SELECT DISTINCT cwd, session_id, seq FROM agent_events)
)
SELECT cwd, session_id, seq, part_no,
       min(seq) OVER (PARTITION BY cwd, session_id, part_no) AS seq_start,
       max(seq) OVER (PARTITION BY cwd, session_id, part_no) AS seq_end
FROM n
"""

# One header per session: identical rows collapsed, earliest created first,
# and the JSON header line with absent optional fields left out.
CANONICAL_HEADERS_SQL = """
WITH p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cwd, session_id
                                 ORDER BY created_at, version, parent_session NULLS FIRST, seed_length NULLS FIRST,
                                          origin NULLS FIRST, delegation_depth NULLS FIRST, agent_preset NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM session_headers)
  ) WHERE rn = 1
)
SELECT cwd, session_id, version, created_at, parent_session, seed_length, origin,
       coalesce(delegation_depth, 0) AS delegation_depth, agent_preset,
       '{"type":"session","version":' || version || ',"id":' || to_json(session_id) || ',"createdAt":' || created_at
       || coalesce(',"cwd":' || to_json(cwd), '') || coalesce(',"parentSession":' || to_json(parent_session), '')
       || coalesce(',"seedLength":' || seed_length, '') || coalesce(',"origin":' || to_json(origin), '')
       || ',"delegationDepth":' || coalesce(delegation_depth, 0)
       || coalesce(',"agentPreset":' || to_json(agent_preset), '') || '}' AS header_line
FROM p
"""

# Delegation chains walked one parent link at a time until a root, a parent
# id with no header, or a repeat; descendants count the walks passing a header.
SESSION_LINEAGE_SQL = """
WITH RECURSIVE h AS (
  SELECT cwd, session_id, created_at, parent_session FROM (
    SELECT *, row_number() OVER (PARTITION BY cwd, session_id
                                 ORDER BY created_at, version, parent_session NULLS FIRST, seed_length NULLS FIRST,
                                          origin NULLS FIRST, delegation_depth NULLS FIRST, agent_preset NULLS FIRST) AS rn
    FROM (SELECT DISTINCT * FROM session_headers)
  ) WHERE rn = 1
), res AS (
  SELECT session_id AS pid, cwd AS pcwd FROM (
    SELECT session_id, cwd, row_number() OVER (PARTITION BY session_id ORDER BY created_at, cwd NULLS FIRST) AS rn FROM h
  ) WHERE rn = 1
), walk AS (
  SELECT cwd, session_id, cwd AS cur_cwd, session_id AS cur_id, 0 AS depth,
         [coalesce('c' || cwd, 'n') || chr(1) || session_id] AS path
  FROM h
  UNION ALL
  SELECT w.cwd, w.session_id, r.pcwd, r.pid, w.depth + 1,
         list_append(w.path, coalesce('c' || r.pcwd, 'n') || chr(1) || r.pid)
  FROM walk w
  JOIN h c ON c.cwd IS NOT DISTINCT FROM w.cur_cwd AND c.session_id = w.cur_id
  JOIN res r ON r.pid = c.parent_session
  WHERE NOT list_contains(w.path, coalesce('c' || r.pcwd, 'n') || chr(1) || r.pid)
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cwd, session_id ORDER BY depth DESC) AS rn FROM walk) WHERE rn = 1
), ended AS (
  SELECT l.cwd, l.session_id, l.cur_id AS root_id, l.depth, l.path,
         c.parent_session IS NOT NULL AND r.pid IS NULL AS dangling,
         r.pid IS NOT NULL AS cyclic
  FROM last l
  JOIN h c ON c.cwd IS NOT DISTINCT FROM l.cur_cwd AND c.session_id = l.cur_id
  LEFT JOIN res r ON r.pid = c.parent_session
), passed AS (
  SELECT node, count(*) AS descendants FROM (SELECT unnest(path[2:]) AS node FROM ended) GROUP BY node
)
SELECT e.cwd, e.session_id, e.root_id, CAST(e.depth AS INTEGER) AS depth, e.dangling, e.cyclic,
       coalesce(p.descendants, 0) AS descendants
FROM ended e LEFT JOIN passed p ON p.node = coalesce('c' || e.cwd, 'n') || chr(1) || e.session_id
"""

# Dormancy of every distinct poll: time since the last change of (size, mtime).
DORMANCY_SQL = """
WITH p AS (SELECT DISTINCT path, observed_at, size_bytes, mtime_ns FROM artifact_observations),
c AS (
  SELECT *, lag(size_bytes) OVER w AS ps, lag(mtime_ns) OVER w AS pm,
         row_number() OVER w AS rn
  FROM p WINDOW w AS (PARTITION BY path ORDER BY observed_at)
), m AS (
  SELECT *, max(CASE WHEN rn = 1 OR ps <> size_bytes OR pm <> mtime_ns THEN observed_at END)
              OVER (PARTITION BY path ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS last_change_at
  FROM c
)
SELECT path, timezone('UTC', observed_at) AS observed_at, size_bytes, timezone('UTC', last_change_at) AS last_change_at,
       epoch_us(observed_at) - epoch_us(last_change_at) >= 300000 * 1000 AS dormant
FROM m
"""

# Sticky conflict flag of every distinct poll against the shipped offset.
REGRESSION_SQL = """
WITH p AS (SELECT DISTINCT path, observed_at, size_bytes FROM artifact_observations),
g AS (SELECT project_dir, session_id, max(uploaded_offset) AS uploaded_offset FROM ship_progress GROUP BY ALL),
j AS (
  SELECT p.*, coalesce(g.uploaded_offset, 0) AS uploaded_offset
  FROM p LEFT JOIN g ON g.project_dir = string_split(p.path, '/')[-3] AND g.session_id = string_split(p.path, '/')[-2]
), reached AS (
  SELECT *, min(observed_at) FILTER (WHERE size_bytes >= uploaded_offset) OVER (PARTITION BY path) AS reached_at FROM j
)
SELECT path, timezone('UTC', observed_at) AS observed_at, size_bytes, uploaded_offset,
       bool_or(size_bytes < uploaded_offset AND observed_at >= coalesce(reached_at, observed_at)) OVER (PARTITION BY path ORDER BY observed_at ROWS UNBOUNDED PRECEDING) AS conflicted
FROM reached
"""

# Manifests at prefix/project/session/_manifest.json with their read error.
_MANIFESTS = """
WITH k AS (
  SELECT object_key AS key, parts[2] AS project_dir, parts[3] AS session_id, body
  FROM (SELECT object_key, body, string_split(object_key, '/') AS parts FROM archive_manifests)
  WHERE len(parts) = 4 AND parts[1] = 'trajectories' AND parts[4] = '_manifest.json'
), r AS (
  SELECT *, CASE WHEN NOT json_valid(body) THEN 'invalid JSON'
                 WHEN json_type(body) <> 'OBJECT' THEN 'not an object'
                 WHEN json_extract_string(body, '$.version') IS DISTINCT FROM '1'
                   THEN 'unsupported version ' || coalesce(json_extract_string(body, '$.version'), 'undefined')
            END AS error
  FROM k
), d AS (
  SELECT key, project_dir, session_id,
         from_json(body, '{"writerId":"VARCHAR","watermark":"BIGINT","format":{"kind":"VARCHAR","sessionFormatVersion":"BIGINT"},
                           "segments":[{"key":"VARCHAR","offsetStart":"BIGINT","offsetEnd":"BIGINT","bytes":"BIGINT"}]}') AS doc
  FROM r WHERE error IS NULL
), s AS (
  SELECT key, project_dir, doc.watermark AS watermark,
         CAST(generate_subscripts(doc.segments, 1) - 1 AS INTEGER) AS pos, unnest(doc.segments) AS seg
  FROM d
), e AS (
  SELECT key, project_dir, watermark, pos, seg.key AS seg_key, seg.offsetStart AS st, seg.offsetEnd AS en, seg.bytes AS b,
         lag(seg.offsetEnd, 1, 0) OVER (PARTITION BY key ORDER BY pos) AS expected
  FROM s
), fmt AS (
  SELECT key,
         CASE WHEN doc.format.kind IS DISTINCT FROM 'jsonl.zstd'
                THEN 'unsupported artifact format ' || coalesce(doc.format.kind, 'undefined')
              WHEN doc.format.sessionFormatVersion IS DISTINCT FROM 0
                THEN 'unsupported session format version ' || coalesce(CAST(doc.format.sessionFormatVersion AS VARCHAR), 'undefined') || ' (expected 0)'
         END AS error
  FROM d
), first_bad AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos) AS rn FROM e
    WHERE st IS DISTINCT FROM expected OR b IS DISTINCT FROM en - st
  ) WHERE rn = 1
), tiling AS (
  SELECT d.key,
         CASE WHEN f.pos IS NOT NULL THEN
                CASE WHEN f.st IS DISTINCT FROM f.expected
                       THEN 'segment ' || f.pos || ' starts at ' || coalesce(CAST(f.st AS VARCHAR), 'undefined')
                            || ', expected ' || coalesce(CAST(f.expected AS VARCHAR), 'undefined')
                     ELSE 'segment ' || f.pos || ' length mismatch' END
              WHEN d.doc.watermark IS DISTINCT FROM coalesce(d.doc.segments[-1].offsetEnd, 0)
                THEN 'watermark ' || coalesce(CAST(d.doc.watermark AS VARCHAR), 'undefined')
                     || ' does not match end ' || coalesce(CAST(d.doc.segments[-1].offsetEnd AS VARCHAR), '0')
         END AS error,
         f.pos AS bad_pos
  FROM d LEFT JOIN first_bad f ON f.key = d.key
), objects AS (
  SELECT e.key, e.pos, e.seg_key, CASE WHEN o.object_key IS NULL THEN 'missing' ELSE 'size' END AS problem,
         e.b AS listed_bytes, octet_length(o.content) AS stored_bytes
  FROM e LEFT JOIN stored_objects o ON o.object_key = e.seg_key
  WHERE o.object_key IS NULL OR octet_length(o.content) IS DISTINCT FROM e.b
)
"""

# Format errors of readable manifests: a foreign kind, then a foreign session format version.
MANIFEST_FORMAT_SQL = _MANIFESTS + "SELECT key, error FROM fmt"

# First tiling fault of every readable manifest, in array order.
SEGMENT_TILING_SQL = _MANIFESTS + "SELECT key, error, bad_pos FROM tiling"

# Segment entries whose object is missing or of another size.
SEGMENT_OBJECTS_SQL = _MANIFESTS + "SELECT key, pos, seg_key AS segment_key, problem, listed_bytes, stored_bytes FROM objects"

# Segment objects that no readable manifest lists.
ORPHAN_OBJECTS_SQL = _MANIFESTS + """
SELECT object_key, octet_length(content) AS bytes, timezone('UTC', last_modified) AS last_modified FROM stored_objects
WHERE object_key LIKE '%.jsonl.zstd' AND object_key NOT IN (SELECT seg_key FROM e WHERE seg_key IS NOT NULL)
"""

# First problem of every manifest: read, format, tiling, then objects.
ARCHIVE_AUDIT_SQL = _MANIFESTS + """
, first_obj AS (
  SELECT key, 'segment ' || coalesce(seg_key, 'undefined')
              || CASE WHEN problem = 'missing' THEN ' is missing'
                      ELSE ' is ' || stored_bytes || ' bytes, manifest says ' || coalesce(CAST(listed_bytes AS VARCHAR), 'undefined') END AS error
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos) AS rn FROM objects) WHERE rn = 1
)
SELECT r.project_dir, r.session_id,
       CASE WHEN r.error IS NOT NULL THEN CASE WHEN r.error LIKE 'unsupported version%' THEN 'version' ELSE 'json' END
            WHEN fmt.error IS NOT NULL THEN CASE WHEN fmt.error LIKE 'unsupported artifact format%' THEN 'kind' ELSE 'format' END
            WHEN tiling.error IS NOT NULL THEN 'tiling'
            WHEN first_obj.error IS NOT NULL THEN 'objects' END AS "check",
       coalesce(r.error, fmt.error, tiling.error, first_obj.error) AS error
FROM r LEFT JOIN fmt ON fmt.key = r.key LEFT JOIN tiling ON tiling.key = r.key LEFT JOIN first_obj ON first_obj.key = r.key
"""

# Archive footprint per project folder.
STORAGE_PER_PROJECT_SQL = ARCHIVE_AUDIT_SQL.replace("SELECT r.project_dir, r.session_id,", ", audit AS (SELECT r.key, r.project_dir, r.session_id,", 1) + """
), listed AS (SELECT key, sum(b) AS listed_bytes FROM e GROUP BY key),
stored AS (
  SELECT string_split(object_key, '/')[1] || '/' || string_split(object_key, '/')[2] AS folder, sum(octet_length(content)) AS stored_bytes
  FROM stored_objects GROUP BY 1
)
SELECT a.project_dir, count(*) AS sessions, count(*) FILTER (WHERE a.error IS NOT NULL) AS faulty,
       coalesce(sum(l.listed_bytes), 0) AS listed_bytes,
       coalesce(any_value(st.stored_bytes), 0) AS stored_bytes
FROM audit a LEFT JOIN listed l ON l.key = a.key LEFT JOIN stored st ON st.folder = 'trajectories/' || a.project_dir
GROUP BY a.project_dir
"""

# Resume offset per session from progress and readable manifests.
RECONCILE_WATERMARKS_SQL = _MANIFESTS + """
, p AS (SELECT project_dir, session_id, any_value(uploaded_offset) AS uploaded_offset, any_value(conflicted) AS conflicted
        FROM ship_progress GROUP BY ALL),
m AS (
  SELECT r.project_dir, r.session_id, r.error, d.doc.watermark AS watermark, d.doc.writerId AS writer_id
  FROM r LEFT JOIN d ON d.key = r.key
), j AS (
  SELECT coalesce(p.project_dir, m.project_dir) AS project_dir, coalesce(p.session_id, m.session_id) AS session_id,
         p.uploaded_offset, p.conflicted,
         m.project_dir IS NOT NULL AND m.error IS NULL AS ok, m.watermark, m.writer_id
  FROM p FULL JOIN m ON p.project_dir = m.project_dir AND p.session_id = m.session_id
), o AS (
  SELECT *, CASE WHEN ok THEN coalesce(watermark, 0) ELSE coalesce(uploaded_offset, 0) END AS resume_offset FROM j
)
SELECT project_dir, session_id, uploaded_offset, CASE WHEN ok THEN watermark END AS watermark, resume_offset,
       resume_offset <> coalesce(uploaded_offset, 0) AS changed,
       CASE WHEN resume_offset <> coalesce(uploaded_offset, 0) THEN false ELSE coalesce(conflicted, false) END AS conflicted,
       ok AND writer_id IS DISTINCT FROM 'trajlake' AS "foreign"
FROM o
"""

# Shipping status over progress rows and local file sizes.
SHIP_STATUS_SQL = """
WITH p AS (SELECT DISTINCT * FROM ship_progress),
a AS (
  SELECT string_split(path, '/')[-3] AS project_dir, string_split(path, '/')[-2] AS session_id, max(size_bytes) AS size_bytes
  FROM local_artifacts GROUP BY ALL
)
SELECT count(*) AS tracked,
       count(*) FILTER (WHERE dormant AND NOT conflicted) AS dormant,
       count(*) FILTER (WHERE conflicted) AS conflicted,
       coalesce(sum(CASE WHEN NOT conflicted THEN greatest(coalesce(a.size_bytes, 0) - uploaded_offset, 0) END), 0) AS lag_bytes,
       coalesce(list_sort(list(p.project_dir || '/' || p.session_id) FILTER (WHERE conflicted)), []) AS conflicts
FROM p LEFT JOIN a ON a.project_dir = p.project_dir AND a.session_id = p.session_id
"""

# Known-type events of the log with every payload field the jobs read, the
# reject reason (invalid data, then the first missing required field) and the
# UTF-16 length of a chunk's text (astral characters count twice).
_PAYLOADS = """
WITH log AS (""" + EVENT_LOG_SQL + """),
k AS (
  SELECT * FROM log
  WHERE type IN ('turn/start', 'request/context', 'step/start', 'assistant/chunk', 'assistant/message',
                 'step/end', 'tool/call', 'tool/result', 'turn/end')
), p AS (
  SELECT cwd, session_id, seq, time, type, valid,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.turn') AS BIGINT) END AS turn,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.step') AS BIGINT) END AS step,
         CASE WHEN valid THEN json_extract_string(data, '$.provider') END AS provider,
         CASE WHEN valid THEN json_extract_string(data, '$.model') END AS model,
         CASE WHEN valid THEN CASE json_extract_string(data, '$.chunk.type')
                         WHEN 'text-delta' THEN 'text' WHEN 'reasoning-delta' THEN 'reasoning' WHEN 'tool-call-delta' THEN 'tool_call'
                         ELSE json_extract_string(data, '$.chunk.type') END END AS chunk_type,
         CASE WHEN valid THEN CASE WHEN json_extract_string(data, '$.chunk.type') IN ('tool_call', 'tool-call-delta')
                                   THEN json_extract_string(data, '$.chunk.argumentsDelta')
                                   ELSE json_extract_string(data, '$.chunk.text') END END AS chunk_text,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.usage.inputTokens') AS BIGINT) END AS input_tokens,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.usage.outputTokens') AS BIGINT) END AS output_tokens,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.usage.cacheReadTokens') AS BIGINT) END AS cache_read_tokens,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.usage.cacheWriteTokens') AS BIGINT) END AS cache_write_tokens,
         CASE WHEN valid THEN json_extract_string(data, '$.callId') END AS call_id,
         CASE WHEN valid THEN json_extract_string(data, '$.name') END AS tool_name,
         CASE WHEN valid THEN json_extract_string(data, '$.arguments') END AS arguments,
         CASE WHEN valid THEN json_extract_string(data, '$.message.content[0].toolCallId') END AS result_call_id,
         CASE WHEN valid THEN TRY_CAST(json_extract(data, '$.message.content[0].isError') AS BOOLEAN) END AS result_is_error,
         CASE WHEN valid THEN json_extract_string(data, '$.error.name') END AS error_name,
         CASE WHEN valid THEN json_extract_string(data, '$.error.code') END AS error_code,
         CASE WHEN valid THEN json_extract_string(data, '$.reason.kind') END AS reason_kind,
         coalesce(CASE WHEN valid THEN json_type(data, '$.error') = 'OBJECT' END, false) AS has_error,
         coalesce(CASE WHEN valid THEN json_type(data, '$.message.content') = 'ARRAY' END, false) AS has_content_field,
         coalesce(CASE WHEN valid THEN json_array_length(data, '$.message.content') > 0 END, false) AS has_content
  FROM k
), r AS (
  SELECT *,
         CASE WHEN NOT valid THEN 'invalid data'
              WHEN type IN ('turn/start', 'turn/end', 'step/start', 'step/end', 'assistant/chunk', 'assistant/message', 'tool/call')
                   AND turn IS NULL THEN 'missing field: turn'
              WHEN type IN ('step/start', 'step/end', 'assistant/chunk', 'assistant/message', 'tool/call')
                   AND step IS NULL THEN 'missing field: step'
              WHEN type = 'tool/call' AND call_id IS NULL THEN 'missing field: callId'
              WHEN type = 'tool/call' AND tool_name IS NULL THEN 'missing field: name'
              WHEN type = 'tool/result' AND NOT has_content_field THEN 'missing field: message.content'
         END AS reason,
         CAST(length(chunk_text) + length(regexp_replace(chunk_text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT) AS chunk_units
  FROM p
)
"""

# Known, well-formed events with their typed payload columns.
TYPED_EVENTS_SQL = _PAYLOADS + """
SELECT cwd, session_id, seq, time, type, turn, step, provider, model, chunk_type, chunk_units,
       input_tokens, output_tokens, cache_read_tokens, cache_write_tokens, call_id, tool_name, arguments,
       result_call_id, result_is_error, error_name, error_code, reason_kind
FROM r WHERE reason IS NULL
"""

# Known-type events set aside, with the reason.
REJECTED_EVENTS_SQL = _PAYLOADS + """
SELECT cwd, session_id, seq, type, reason FROM r WHERE reason IS NOT NULL
"""

# Failure flag, status and error type of every tool result with content.
TOOL_RESULTS_SQL = _PAYLOADS + """
, c AS (
  SELECT *, has_error OR coalesce(result_is_error, false) AS failed
  FROM r WHERE reason IS NULL AND type = 'tool/result' AND has_content
)
SELECT cwd, session_id, seq, result_call_id AS call_id, failed,
       CASE WHEN failed THEN 'ERROR' ELSE 'UNSET' END AS status_code,
       CASE WHEN has_error THEN coalesce(error_name, 'undefined') || ': ' || coalesce(error_code, 'undefined')
            WHEN failed THEN 'tool result isError' END AS status_message,
       CASE WHEN failed THEN coalesce(error_name, 'ToolError') END AS error_type
FROM c
"""

# Typed rows, and for every row of a turn the next turn/end of that turn (nte).
_TURN_ROWS = _PAYLOADS + """
, typed AS (SELECT * FROM r WHERE reason IS NULL),
tr0 AS (
  SELECT *, first(CASE WHEN type = 'turn/end' THEN {'seq': seq, 'time': time} END IGNORE NULLS) OVER (
              PARTITION BY cwd, session_id, turn ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nte
  FROM typed
  WHERE type IN ('turn/start', 'turn/end', 'step/start', 'assistant/chunk', 'assistant/message', 'step/end', 'tool/call')
), tr AS (SELECT *, nte.seq AS nte_seq, nte.time AS nte_ms FROM tr0),
steps AS (
  SELECT *, type = 'step/start' OR (type IN ('assistant/chunk', 'assistant/message')
                                    AND (prev_type IS NULL OR prev_type = 'step/end')) AS is_open
  FROM (
    SELECT *, lag(type) OVER (PARTITION BY cwd, session_id, turn, nte_seq, step ORDER BY seq) AS prev_type
    FROM tr WHERE type IN ('step/start', 'assistant/chunk', 'assistant/message', 'step/end')
  )
), chats AS (
  SELECT cwd, session_id, turn, step, seq AS open_seq,
         coalesce(nc.seq, nte_seq) AS close_seq, time AS start_ms,
         CASE WHEN nc IS NOT NULL THEN nc.time ELSE nte_ms END AS end_ms,
         CASE WHEN nc IS NOT NULL THEN CASE WHEN nc.is_end THEN 'own_end' ELSE 'superseded' END
              WHEN nte_seq IS NOT NULL THEN 'turn_end' ELSE 'open' END AS closed_by,
         type <> 'step/start' AS implicit
  FROM (
    SELECT *, first(CASE WHEN is_open OR type = 'step/end' THEN {'seq': seq, 'time': time, 'is_end': type = 'step/end'} END IGNORE NULLS)
                OVER (PARTITION BY cwd, session_id, turn, nte_seq, step ORDER BY seq
                      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nc
    FROM steps
  ) WHERE is_open
), chat_rows AS (
  SELECT *, max(CASE WHEN is_open THEN seq END) OVER (PARTITION BY cwd, session_id, turn, nte_seq, step ORDER BY seq
                                                      ROWS UNBOUNDED PRECEDING) AS open_seq
  FROM steps
), results AS (
  SELECT cwd, session_id, seq, time, result_call_id AS call_id,
         CASE WHEN has_error OR coalesce(result_is_error, false) THEN 'ERROR' ELSE 'UNSET' END AS status_code,
         CASE WHEN has_error THEN coalesce(error_name, 'undefined') || ': ' || coalesce(error_code, 'undefined')
              WHEN coalesce(result_is_error, false) THEN 'tool result isError' END AS status_message,
         CASE WHEN has_error OR coalesce(result_is_error, false) THEN coalesce(error_name, 'ToolError') END AS error_type
  FROM typed WHERE type = 'tool/result' AND has_content AND result_call_id IS NOT NULL
), calls AS (SELECT * FROM tr WHERE type = 'tool/call'),
long_args AS (
  SELECT cwd, session_id, seq, string_split(arguments, '') AS chars FROM calls
  WHERE length(arguments) + length(regexp_replace(arguments, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) > 8192
), cut_args AS (
  SELECT cwd, session_id, seq, string_agg(ch, '' ORDER BY i) AS arguments
  FROM (
    SELECT *, sum(CASE WHEN unicode(ch) > 65535 THEN 2 ELSE 1 END) OVER (PARTITION BY cwd, session_id, seq ORDER BY i) AS units
    FROM (SELECT cwd, session_id, seq, unnest(chars) AS ch, generate_subscripts(chars, 1) AS i FROM long_args)
  ) WHERE units <= 8192 GROUP BY cwd, session_id, seq
), u AS (
  SELECT c.cwd, c.session_id, c.call_id, c.tool_name, c.turn, c.step, c.seq, c.time, c.nte_seq, c.nte_ms,
         coalesce(a.arguments, CASE WHEN l.seq IS NOT NULL THEN '' ELSE c.arguments END) AS arguments, 'call' AS kind,
         NULL AS r_status, NULL AS r_message, NULL AS r_error
  FROM calls c
  LEFT JOIN cut_args a ON a.cwd IS NOT DISTINCT FROM c.cwd AND a.session_id = c.session_id AND a.seq = c.seq
  LEFT JOIN long_args l ON l.cwd IS NOT DISTINCT FROM c.cwd AND l.session_id = c.session_id AND l.seq = c.seq
  UNION ALL
  SELECT cwd, session_id, call_id, NULL, NULL, NULL, seq, time, NULL, NULL, NULL, 'result', status_code, status_message, error_type
  FROM results
), tools AS (
  SELECT cwd, session_id, call_id, tool_name, turn, step, seq AS open_seq,
         CASE WHEN first_close THEN nx.seq ELSE nte_seq END AS close_seq, time AS start_ms,
         CASE WHEN first_close THEN nx.time ELSE nte_ms END AS end_ms,
         CASE WHEN first_close THEN CASE WHEN nx.kind = 'result' THEN 'own_end' ELSE 'superseded' END
              WHEN nte_seq IS NOT NULL THEN 'turn_end' ELSE 'open' END AS closed_by,
         CASE WHEN first_close AND nx.kind = 'result' THEN nx.s WHEN NOT first_close AND nte_seq IS NOT NULL THEN 'ERROR' ELSE 'UNSET' END AS status_code,
         CASE WHEN first_close AND nx.kind = 'result' THEN nx.m WHEN NOT first_close AND nte_seq IS NOT NULL THEN 'turn ended before tool/result' END AS status_message,
         CASE WHEN first_close AND nx.kind = 'result' THEN nx.e END AS error_type,
         arguments
  FROM (
    SELECT *, coalesce(nx IS NOT NULL AND (nte_seq IS NULL OR nx.seq < nte_seq), false) AS first_close
    FROM (
      SELECT *, lead({'kind': kind, 'seq': seq, 'time': time, 's': r_status, 'm': r_message, 'e': r_error})
                  OVER (PARTITION BY cwd, session_id, call_id ORDER BY seq) AS nx
      FROM u
    ) WHERE kind = 'call'
  )
)
"""

# Turn spans: each start closed by the next start or end of its (session, turn).
TURN_SPANS_SQL = _TURN_ROWS + """
SELECT cwd, session_id, turn, seq AS open_seq, CASE WHEN nt IS NOT NULL THEN ns END AS close_seq,
       time AS start_ms, ntime AS end_ms,
       CASE WHEN nt = 'turn/end' THEN 'own_end' WHEN nt = 'turn/start' THEN 'superseded' ELSE 'open' END AS closed_by,
       CASE WHEN nt = 'turn/end' THEN nr END AS end_reason, 'UNSET' AS status_code
FROM (
  SELECT *, lead(type) OVER w AS nt, lead(seq) OVER w AS ns, lead(time) OVER w AS ntime, lead(reason_kind) OVER w AS nr
  FROM typed WHERE type IN ('turn/start', 'turn/end')
  WINDOW w AS (PARTITION BY cwd, session_id, turn ORDER BY seq)
) WHERE type = 'turn/start'
"""

# Chat spans: openers of each (session, turn, nte, step) group and what closes them.
CHAT_SPANS_SQL = _TURN_ROWS + """
SELECT cwd, session_id, turn, step, open_seq, close_seq, start_ms, end_ms, closed_by, implicit FROM chats
"""

# Tool spans: each call closed by the next result or call with its id, or its turn's end.
TOOL_SPANS_SQL = _TURN_ROWS + """
SELECT cwd, session_id, call_id, tool_name, turn, step, open_seq, close_seq, start_ms, end_ms, closed_by,
       status_code, status_message, error_type, arguments
FROM tools
"""

# Chunk count and UTF-16 totals per chat span, reported only when its own end closed it.
CHUNK_TOTALS_SQL = _TURN_ROWS + """
, agg AS (
  SELECT cwd, session_id, open_seq,
         count(*) FILTER (WHERE type = 'assistant/chunk') AS chunks,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'text'), 0) AS text_units,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'reasoning'), 0) AS reasoning_units,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'tool_call'), 0) AS tool_call_delta_units
  FROM chat_rows WHERE open_seq IS NOT NULL GROUP BY ALL
)
SELECT c.cwd, c.session_id, c.open_seq,
       CASE WHEN c.closed_by = 'own_end' THEN coalesce(a.chunks, 0) END AS chunks,
       CASE WHEN c.closed_by = 'own_end' THEN coalesce(a.text_units, 0) END AS text_units,
       CASE WHEN c.closed_by = 'own_end' THEN coalesce(a.reasoning_units, 0) END AS reasoning_units,
       CASE WHEN c.closed_by = 'own_end' THEN coalesce(a.tool_call_delta_units, 0) END AS tool_call_delta_units
FROM chats c LEFT JOIN agg a ON a.cwd IS NOT DISTINCT FROM c.cwd AND a.session_id = c.session_id AND a.open_seq = c.open_seq
"""

# Last reported value of each usage field per chat span.
STEP_USAGE_SQL = _TURN_ROWS + """
, m AS (SELECT * FROM chat_rows WHERE type = 'assistant/message' AND open_seq IS NOT NULL),
agg AS (
  SELECT cwd, session_id, open_seq,
         arg_max(input_tokens, seq) FILTER (WHERE input_tokens IS NOT NULL) AS input_tokens,
         arg_max(output_tokens, seq) FILTER (WHERE output_tokens IS NOT NULL) AS output_tokens,
         arg_max(cache_read_tokens, seq) FILTER (WHERE cache_read_tokens IS NOT NULL) AS cache_read_tokens,
         arg_max(cache_write_tokens, seq) FILTER (WHERE cache_write_tokens IS NOT NULL) AS cache_write_tokens
  FROM m GROUP BY ALL
)
SELECT c.cwd, c.session_id, c.open_seq, a.input_tokens, a.output_tokens, a.cache_read_tokens, a.cache_write_tokens
FROM chats c LEFT JOIN agg a ON a.cwd IS NOT DISTINCT FROM c.cwd AND a.session_id = c.session_id AND a.open_seq = c.open_seq
"""

# The latest model context strictly before each chat span opens.
STEP_MODEL_CONTEXT_SQL = _TURN_ROWS + """
, u2 AS (
  SELECT cwd, session_id, open_seq AS o, 1 AS src, NULL AS ctx FROM chats
  UNION ALL
  SELECT cwd, session_id, seq, 0, {'seq': seq, 'provider': provider, 'model': model} FROM typed WHERE type = 'request/context'
), f AS (
  SELECT *, last(ctx IGNORE NULLS) OVER (PARTITION BY cwd, session_id ORDER BY o, src ROWS UNBOUNDED PRECEDING) AS cur FROM u2
)
SELECT cwd, session_id, o AS open_seq, cur.seq AS context_seq, cur.provider AS provider, cur.model AS model
FROM f WHERE src = 1
"""

# Chat and tool spans that their turn's end closed.
DANGLING_CLOSURES_SQL = _TURN_ROWS + """
SELECT cwd, session_id, 'chat' AS name, open_seq, turn, close_seq AS closing_seq, 'UNSET' AS status_code, NULL AS status_message
FROM chats WHERE closed_by = 'turn_end'
UNION ALL
SELECT cwd, session_id, 'execute_tool', open_seq, turn, close_seq, status_code, status_message
FROM tools WHERE closed_by = 'turn_end'
"""

# Turn spans, parents (the latest span of the right kind open when a span
# opens), and the full drained span table with its digest ids.
_SPANS = _TURN_ROWS + """
, turns AS (
  SELECT cwd, session_id, turn, seq AS open_seq, CASE WHEN nt IS NOT NULL THEN ns END AS close_seq,
         time AS start_ms, ntime AS end_ms,
         CASE WHEN nt = 'turn/end' THEN 'own_end' WHEN nt = 'turn/start' THEN 'superseded' ELSE 'open' END AS closed_by,
         CASE WHEN nt = 'turn/end' THEN nr END AS end_reason
  FROM (
    SELECT *, lead(type) OVER w AS nt, lead(seq) OVER w AS ns, lead(time) OVER w AS ntime, lead(reason_kind) OVER w AS nr
    FROM typed WHERE type IN ('turn/start', 'turn/end')
    WINDOW w AS (PARTITION BY cwd, session_id, turn ORDER BY seq)
  ) WHERE type = 'turn/start'
), chat_par AS (
  SELECT c.cwd, c.session_id, c.open_seq, max(t.open_seq) AS turn_parent
  FROM chats c JOIN turns t
    ON t.cwd IS NOT DISTINCT FROM c.cwd AND t.session_id = c.session_id AND t.turn = c.turn
   AND t.open_seq < c.open_seq AND (t.close_seq IS NULL OR t.close_seq > c.open_seq)
  GROUP BY ALL
), tool_chat AS (
  SELECT o.cwd, o.session_id, o.open_seq, max(c.open_seq) AS chat_parent
  FROM tools o JOIN chats c
    ON c.cwd IS NOT DISTINCT FROM o.cwd AND c.session_id = o.session_id AND c.turn = o.turn AND c.step = o.step
   AND c.open_seq < o.open_seq AND (c.close_seq IS NULL OR c.close_seq > o.open_seq)
  GROUP BY ALL
), tool_turn AS (
  SELECT o.cwd, o.session_id, o.open_seq, max(t.open_seq) AS turn_parent
  FROM tools o JOIN turns t
    ON t.cwd IS NOT DISTINCT FROM o.cwd AND t.session_id = o.session_id AND t.turn = o.turn
   AND t.open_seq < o.open_seq AND (t.close_seq IS NULL OR t.close_seq > o.open_seq)
  GROUP BY ALL
), parents AS (
  SELECT c.cwd, c.session_id, 'chat' AS name, c.open_seq,
         CASE WHEN p.turn_parent IS NOT NULL THEN 'gen_ai.turn' END AS parent_name, p.turn_parent AS parent_open_seq,
         CASE WHEN p.turn_parent IS NOT NULL THEN 'gen_ai.turn' ELSE 'chat' END AS root_name,
         coalesce(p.turn_parent, c.open_seq) AS root_open_seq
  FROM chats c LEFT JOIN chat_par p ON p.cwd IS NOT DISTINCT FROM c.cwd AND p.session_id = c.session_id AND p.open_seq = c.open_seq
  UNION ALL
  SELECT o.cwd, o.session_id, 'execute_tool', o.open_seq,
         CASE WHEN tc.chat_parent IS NOT NULL THEN 'chat' WHEN tt.turn_parent IS NOT NULL THEN 'gen_ai.turn' END,
         coalesce(tc.chat_parent, tt.turn_parent),
         CASE WHEN tc.chat_parent IS NOT NULL THEN CASE WHEN cp.turn_parent IS NOT NULL THEN 'gen_ai.turn' ELSE 'chat' END
              WHEN tt.turn_parent IS NOT NULL THEN 'gen_ai.turn' ELSE 'execute_tool' END,
         CASE WHEN tc.chat_parent IS NOT NULL THEN coalesce(cp.turn_parent, tc.chat_parent)
              WHEN tt.turn_parent IS NOT NULL THEN tt.turn_parent ELSE o.open_seq END
  FROM tools o
  LEFT JOIN tool_chat tc ON tc.cwd IS NOT DISTINCT FROM o.cwd AND tc.session_id = o.session_id AND tc.open_seq = o.open_seq
  LEFT JOIN chat_par cp ON cp.cwd IS NOT DISTINCT FROM o.cwd AND cp.session_id = o.session_id AND cp.open_seq = tc.chat_parent
  LEFT JOIN tool_turn tt ON tt.cwd IS NOT DISTINCT FROM o.cwd AND tt.session_id = o.session_id AND tt.open_seq = o.open_seq
), ctx AS (
  SELECT cwd, session_id, o AS open_seq, cur.provider AS provider, cur.model AS model
  FROM (
    SELECT *, last(ctx IGNORE NULLS) OVER (PARTITION BY cwd, session_id ORDER BY o, src ROWS UNBOUNDED PRECEDING) AS cur
    FROM (
      SELECT cwd, session_id, open_seq AS o, 1 AS src, NULL AS ctx FROM chats
      UNION ALL
      SELECT cwd, session_id, seq, 0, {'seq': seq, 'provider': provider, 'model': model} FROM typed WHERE type = 'request/context'
    )
  ) WHERE src = 1
), usage AS (
  SELECT cwd, session_id, open_seq,
         arg_max(input_tokens, seq) FILTER (WHERE input_tokens IS NOT NULL) AS input_tokens,
         arg_max(output_tokens, seq) FILTER (WHERE output_tokens IS NOT NULL) AS output_tokens,
         arg_max(cache_read_tokens, seq) FILTER (WHERE cache_read_tokens IS NOT NULL) AS cache_read_tokens,
         arg_max(cache_write_tokens, seq) FILTER (WHERE cache_write_tokens IS NOT NULL) AS cache_write_tokens,
         count(*) FILTER (WHERE type = 'assistant/chunk') AS chunks,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'text'), 0) AS text_units,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'reasoning'), 0) AS reasoning_units,
         coalesce(sum(chunk_units) FILTER (WHERE type = 'assistant/chunk' AND chunk_type = 'tool_call'), 0) AS tool_call_delta_units
  FROM chat_rows WHERE open_seq IS NOT NULL GROUP BY ALL
), sp0 AS (
  SELECT cwd, session_id, 'gen_ai.turn' AS name, open_seq, close_seq, start_ms, end_ms, closed_by,
         'UNSET' AS status_code, CAST(NULL AS VARCHAR) AS status_message, turn, CAST(NULL AS BIGINT) AS step, end_reason,
         CAST(NULL AS VARCHAR) AS provider, CAST(NULL AS VARCHAR) AS model,
         CAST(NULL AS BIGINT) AS input_tokens, CAST(NULL AS BIGINT) AS output_tokens,
         CAST(NULL AS BIGINT) AS cache_read_tokens, CAST(NULL AS BIGINT) AS cache_write_tokens,
         CAST(NULL AS BIGINT) AS chunks, CAST(NULL AS BIGINT) AS text_units, CAST(NULL AS BIGINT) AS reasoning_units,
         CAST(NULL AS BIGINT) AS tool_call_delta_units, CAST(NULL AS VARCHAR) AS tool_name, CAST(NULL AS VARCHAR) AS call_id,
         CAST(NULL AS VARCHAR) AS tool_arguments, CAST(NULL AS VARCHAR) AS error_type,
         CAST(NULL AS VARCHAR) AS parent_name, CAST(NULL AS BIGINT) AS parent_open_seq,
         'gen_ai.turn' AS root_name, open_seq AS root_open_seq
  FROM turns
  UNION ALL
  SELECT c.cwd, c.session_id, 'chat', c.open_seq, c.close_seq, c.start_ms, c.end_ms, c.closed_by, 'UNSET', NULL, c.turn, c.step, NULL,
         x.provider, x.model, u.input_tokens, u.output_tokens, u.cache_read_tokens, u.cache_write_tokens,
         CASE WHEN c.closed_by = 'own_end' THEN coalesce(u.chunks, 0) END,
         CASE WHEN c.closed_by = 'own_end' THEN coalesce(u.text_units, 0) END,
         CASE WHEN c.closed_by = 'own_end' THEN coalesce(u.reasoning_units, 0) END,
         CASE WHEN c.closed_by = 'own_end' THEN coalesce(u.tool_call_delta_units, 0) END,
         NULL, NULL, NULL, NULL, p.parent_name, p.parent_open_seq, p.root_name, p.root_open_seq
  FROM chats c
  LEFT JOIN ctx x ON x.cwd IS NOT DISTINCT FROM c.cwd AND x.session_id = c.session_id AND x.open_seq = c.open_seq
  LEFT JOIN usage u ON u.cwd IS NOT DISTINCT FROM c.cwd AND u.session_id = c.session_id AND u.open_seq = c.open_seq
  LEFT JOIN parents p ON p.name = 'chat' AND p.cwd IS NOT DISTINCT FROM c.cwd AND p.session_id = c.session_id AND p.open_seq = c.open_seq
  UNION ALL
  SELECT o.cwd, o.session_id, 'execute_tool', o.open_seq, o.close_seq, o.start_ms, o.end_ms, o.closed_by, o.status_code, o.status_message,
         o.turn, o.step, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         o.tool_name, o.call_id, o.arguments, o.error_type, p.parent_name, p.parent_open_seq, p.root_name, p.root_open_seq
  FROM tools o
  LEFT JOIN parents p ON p.name = 'execute_tool' AND p.cwd IS NOT DISTINCT FROM o.cwd AND p.session_id = o.session_id AND p.open_seq = o.open_seq
), last_t AS (SELECT cwd, session_id, max(time) AS last_ms FROM log GROUP BY ALL),
sp AS (
  SELECT s.* REPLACE (
           CASE WHEN s.closed_by = 'open' THEN NULL ELSE s.close_seq END AS close_seq,
           CASE WHEN s.closed_by = 'open' THEN l.last_ms ELSE s.end_ms END AS end_ms,
           CASE WHEN s.closed_by = 'open' THEN 'drain' ELSE s.closed_by END AS closed_by,
           CASE WHEN s.closed_by = 'open' THEN 'UNSET' ELSE s.status_code END AS status_code,
           CASE WHEN s.closed_by = 'open' THEN NULL ELSE s.status_message END AS status_message)
  FROM sp0 s LEFT JOIN last_t l ON l.cwd IS NOT DISTINCT FROM s.cwd AND l.session_id = s.session_id
  WHERE s.closed_by <> 'superseded'
), spans AS (
  SELECT cwd, session_id, name, open_seq, close_seq, start_ms, end_ms, closed_by, status_code, status_message, turn, step,
         end_reason, provider, model, input_tokens, output_tokens, cache_read_tokens, cache_write_tokens, chunks, text_units,
         reasoning_units, tool_call_delta_units, tool_name, call_id, tool_arguments, error_type, parent_name, parent_open_seq,
         substring(sha256(concat_ws(chr(1), coalesce('c' || cwd, 'n'), session_id, name, CAST(open_seq AS VARCHAR))), 1, 16) AS span_id,
         substring(sha256('trace' || chr(1) || concat_ws(chr(1), coalesce('c' || cwd, 'n'), session_id, root_name,
                                                       CAST(root_open_seq AS VARCHAR))), 1, 32) AS trace_id,
         CASE WHEN parent_open_seq IS NOT NULL THEN
           substring(sha256(concat_ws(chr(1), coalesce('c' || cwd, 'n'), session_id, parent_name, CAST(parent_open_seq AS VARCHAR))), 1, 16)
         END AS parent_span_id
  FROM sp
), hdr AS (""" + CANONICAL_HEADERS_SQL + """)
"""

# Parent and trace root of every chat and tool span, superseded ones included.
SPAN_PARENTS_SQL = _SPANS + "SELECT cwd, session_id, name, open_seq, parent_name, parent_open_seq, root_name, root_open_seq FROM parents"

# The full span table: superseded spans left out, open ones drained at the session's last time.
SPAN_TABLE_SQL = _SPANS + "SELECT * FROM spans"

# Output tokens of chat spans per conversation (the session id alone).
TOKENS_PER_CONVERSATION_SQL = _SPANS + """
SELECT session_id AS conversation_id, sum(coalesce(output_tokens, 0)) AS output_tokens, count(*) AS n_chats
FROM spans WHERE name = 'chat' GROUP BY session_id
"""

# Per-session counts, tokens and time range, with header fields.
SESSION_SUMMARY_SQL = _SPANS + """
SELECT s.cwd, s.session_id,
       count(*) FILTER (WHERE name = 'gen_ai.turn') AS turns,
       count(*) FILTER (WHERE name = 'gen_ai.turn' AND end_reason = 'aborted') AS aborted_turns,
       count(*) FILTER (WHERE name = 'chat') AS chats,
       count(*) FILTER (WHERE name = 'execute_tool') AS tools,
       count(*) FILTER (WHERE name = 'execute_tool' AND status_code = 'ERROR') AS failed_tools,
       sum(coalesce(input_tokens, 0)) AS input_tokens, sum(coalesce(output_tokens, 0)) AS output_tokens,
       least(min(start_ms), min(end_ms)) AS first_ms, greatest(max(start_ms), max(end_ms)) AS last_ms,
       any_value(h.origin) AS origin, any_value(h.agent_preset) AS agent_preset
FROM spans s LEFT JOIN hdr h ON h.cwd IS NOT DISTINCT FROM s.cwd AND h.session_id = s.session_id
GROUP BY s.cwd, s.session_id
"""

# Calls, answers, failures and unanswered calls per tool name.
TOOL_USAGE_STATS_SQL = _SPANS + """
SELECT tool_name, count(*) AS calls,
       count(*) FILTER (WHERE closed_by = 'own_end') AS answered,
       count(*) FILTER (WHERE closed_by = 'own_end' AND status_code = 'ERROR') AS failed,
       count(*) FILTER (WHERE closed_by = 'turn_end') AS unanswered,
       count(*) FILTER (WHERE closed_by = 'drain') AS open_or_drained,
       CASE WHEN count(*) FILTER (WHERE closed_by = 'own_end') > 0
            THEN CAST(count(*) FILTER (WHERE closed_by = 'own_end' AND status_code = 'ERROR') AS DOUBLE)
                 / count(*) FILTER (WHERE closed_by = 'own_end') END AS failure_rate
FROM spans WHERE name = 'execute_tool' GROUP BY tool_name
"""

# Daily chats and token sums per provider and model (UTC day of the span start).
TOKEN_USAGE_DAILY_SQL = _SPANS + """
SELECT DATE '1970-01-01' + CAST(floor(start_ms / 86400000) AS INTEGER) AS day, provider, model, count(*) AS chats,
       sum(coalesce(input_tokens, 0)) AS input_tokens, sum(coalesce(output_tokens, 0)) AS output_tokens,
       sum(coalesce(cache_read_tokens, 0)) AS cache_read_tokens, sum(coalesce(cache_write_tokens, 0)) AS cache_write_tokens
FROM spans WHERE name = 'chat' AND start_ms IS NOT NULL GROUP BY ALL
"""

# Turn outcomes per agent preset and origin.
TURN_OUTCOMES_SQL = _SPANS + """
SELECT h.agent_preset, h.origin,
       CASE WHEN s.closed_by = 'own_end' THEN s.end_reason WHEN s.closed_by = 'drain' THEN 'drained' END AS outcome,
       count(*) AS turns
FROM spans s LEFT JOIN hdr h ON h.cwd IS NOT DISTINCT FROM s.cwd AND h.session_id = s.session_id
WHERE s.name = 'gen_ai.turn' GROUP BY ALL
"""

# The five most called tools per project folder (cwd).
TOP_TOOLS_SQL = _SPANS + """
SELECT cwd, tool_name, calls, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY cwd ORDER BY calls DESC, tool_name) AS rank
  FROM (SELECT cwd, tool_name, count(*) AS calls FROM spans WHERE name = 'execute_tool' GROUP BY ALL)
) WHERE rank <= 5
"""

# Time of completed turns: every stretch between two neighbouring starts or ends is one kind of time.
TURN_TIME_SQL = _SPANS + """
, done AS (
  SELECT * FROM spans WHERE name = 'gen_ai.turn' AND closed_by = 'own_end' AND end_ms >= start_ms
), runs AS (
  SELECT d.trace_id, s.name, greatest(s.start_ms, d.start_ms) AS lo, least(s.end_ms, d.end_ms) AS hi
  FROM done d JOIN spans s ON s.trace_id = d.trace_id
  WHERE s.name <> 'gen_ai.turn' AND s.end_ms >= s.start_ms AND s.start_ms < d.end_ms AND s.end_ms > d.start_ms
), cuts AS (
  SELECT trace_id, start_ms AS ms FROM done UNION SELECT trace_id, end_ms FROM done
  UNION SELECT trace_id, lo FROM runs UNION SELECT trace_id, hi FROM runs
), stretches AS (
  SELECT trace_id, ms AS lo, lead(ms) OVER (PARTITION BY trace_id ORDER BY ms) AS hi FROM cuts
), kinds AS (
  SELECT c.trace_id, c.hi - c.lo AS ms, coalesce(bool_or(r.name = 'execute_tool'), false) AS tool, count(r.name) > 0 AS busy
  FROM stretches c LEFT JOIN runs r ON r.trace_id = c.trace_id AND r.lo <= c.lo AND r.hi >= c.hi
  WHERE c.hi IS NOT NULL GROUP BY c.trace_id, c.lo, c.hi
)
SELECT any_value(d.cwd) AS cwd, any_value(d.session_id) AS session_id, any_value(d.turn) AS turn, any_value(d.open_seq) AS open_seq,
       any_value(d.end_ms - d.start_ms) AS duration_ms,
       coalesce(sum(ms) FILTER (WHERE tool), 0) AS tool_ms, coalesce(sum(ms) FILTER (WHERE busy AND NOT tool), 0) AS model_ms,
       coalesce(sum(ms) FILTER (WHERE NOT busy), 0) AS other_ms
FROM done d LEFT JOIN kinds k ON k.trace_id = d.trace_id GROUP BY d.trace_id
"""

# The 100 longest completed turns with the chat and tool spans under them.
LONGEST_TURNS_SQL = _SPANS + """
, kids AS (
  SELECT cwd, session_id, trace_id, count(*) FILTER (WHERE name = 'chat') AS steps,
         count(*) FILTER (WHERE name = 'execute_tool') AS tools
  FROM spans WHERE name <> 'gen_ai.turn' GROUP BY ALL
), top AS (
  SELECT cwd, session_id, turn, open_seq, trace_id, end_ms - start_ms AS duration_ms FROM spans
  WHERE name = 'gen_ai.turn' AND closed_by = 'own_end' AND start_ms IS NOT NULL AND end_ms IS NOT NULL
  ORDER BY duration_ms DESC, cwd NULLS FIRST, session_id NULLS FIRST, open_seq NULLS FIRST LIMIT 100
)
SELECT t.cwd, t.session_id, t.turn, t.open_seq, t.duration_ms, coalesce(k.steps, 0) AS steps, coalesce(k.tools, 0) AS tools
FROM top t LEFT JOIN kids k ON k.cwd IS NOT DISTINCT FROM t.cwd AND k.session_id = t.session_id AND k.trace_id = t.trace_id
"""

# Share of input tokens read from cache per provider and model.
CACHE_HIT_RATIO_SQL = _SPANS + """
SELECT provider, model, sum(coalesce(input_tokens, 0)) AS input_tokens, sum(coalesce(cache_read_tokens, 0)) AS cache_read_tokens,
       CASE WHEN sum(coalesce(input_tokens, 0)) + sum(coalesce(cache_read_tokens, 0)) <> 0
            THEN CAST(sum(coalesce(cache_read_tokens, 0)) AS DOUBLE)
                 / (sum(coalesce(input_tokens, 0)) + sum(coalesce(cache_read_tokens, 0))) END AS ratio
FROM spans WHERE name = 'chat' GROUP BY ALL
"""

# Consecutive tool pairs within a turn.
TOOL_TRANSITIONS_SQL = _SPANS + """
SELECT tool_name AS from_tool, to_tool, count(*) AS n FROM (
  SELECT tool_name, lead(tool_name) OVER w AS to_tool, lead(open_seq) OVER w AS next_seq
  FROM spans WHERE name = 'execute_tool'
  WINDOW w AS (PARTITION BY cwd, session_id, turn ORDER BY open_seq)
) WHERE next_seq IS NOT NULL GROUP BY ALL
"""

# One-hour tumbling windows of chat tokens by span start.
HOURLY_TOKENS_SQL = _SPANS + """
SELECT timezone('UTC', to_timestamp(CAST(floor(start_ms / 3600000) AS BIGINT) * 3600)) AS window_start, count(*) AS chats,
       sum(coalesce(input_tokens, 0)) AS input_tokens, sum(coalesce(output_tokens, 0)) AS output_tokens,
       count(DISTINCT {'cwd': cwd, 'session_id': session_id}) AS sessions
FROM spans WHERE name = 'chat' AND start_ms IS NOT NULL GROUP BY ALL
"""

# Failed tool spans per tool, error type and message.
TOOL_ERRORS_SQL = _SPANS + """
SELECT tool_name, error_type, status_message, count(*) AS failures,
       count(DISTINCT {'cwd': cwd, 'session_id': session_id}) AS sessions
FROM spans WHERE name = 'execute_tool' AND status_code = 'ERROR' GROUP BY ALL
"""

# Sessions live and spans open at 2026-03-15T00:00:00Z.
LIVE_SPAN_STATUS_SQL = _SPANS + """
, open_now AS (
  SELECT name FROM sp0
  WHERE closed_by <> 'superseded' AND start_ms <= 1773532800000 AND (end_ms IS NULL OR end_ms > 1773532800000)
)
SELECT (SELECT count(*) FROM (SELECT DISTINCT cwd, session_id FROM log WHERE time <= 1773532800000)) AS live_sessions,
       (SELECT count(*) FROM open_now) AS open_spans,
       (SELECT count(*) FROM open_now WHERE name = 'gen_ai.turn') AS open_turns,
       (SELECT count(*) FROM open_now WHERE name = 'chat') AS open_chats,
       (SELECT count(*) FROM open_now WHERE name = 'execute_tool') AS open_tools
"""

# Spans still open at the end of their session's log, closed at its last event time.
DRAIN_OPEN_SPANS_SQL = _SPANS + """
SELECT s.cwd, s.session_id, s.name, s.open_seq, l.last_ms AS end_ms, 'drain' AS closed_by, 'UNSET' AS status_code,
       CAST(CASE s.name WHEN 'execute_tool' THEN 1 WHEN 'chat' THEN 2 ELSE 3 END AS INTEGER) AS drain_order
FROM sp0 s LEFT JOIN last_t l ON l.cwd IS NOT DISTINCT FROM s.cwd AND l.session_id = s.session_id
WHERE s.closed_by = 'open'
"""


def _escaped(expr: str) -> str:
    """SQL that escapes ``expr`` per UTF-16 code unit: A-Z a-z 0-9 . _ - pass, others become ~XXXX."""
    return f"""array_to_string(list_transform(string_split({expr}, ''), lambda ch:
      CASE WHEN ch = '' THEN ''
           WHEN regexp_matches(ch, '^[A-Za-z0-9._-]$') THEN ch
           WHEN unicode(ch) <= 65535 THEN '~' || printf('%04X', unicode(ch))
           ELSE '~' || printf('%04X', 55296 + ((unicode(ch) - 65536) >> 10))
                || '~' || printf('%04X', 56320 + ((unicode(ch) - 65536) & 1023)) END), '')"""


# Project folder, encoded id and object keys of every canonical header.
ARCHIVE_KEYS_SQL = """
WITH h AS (""" + CANONICAL_HEADERS_SQL + """),
k AS (
  SELECT cwd, session_id,
         CASE WHEN cwd = '' THEN 'empty cwd' WHEN session_id IN ('.', '..') THEN 'unsafe id' END AS error,
         CASE WHEN cwd IS NULL THEN '_no-cwd'
              ELSE '--' || substring(coalesce(nullif(regexp_replace(""" + _escaped("regexp_replace(cwd, '[/\\\\:]+', '-', 'g')") + """, '^-+', ''), ''), 'root'), 1, 251) || '--'
         END AS project,
         """ + _escaped("session_id") + """ AS encoded
  FROM h
)
SELECT cwd, session_id,
       CASE WHEN error IS NULL THEN project END AS project_dir,
       CASE WHEN error IS NULL THEN encoded END AS encoded_id,
       CASE WHEN error IS NULL THEN 'trajectories/' || project || '/' || encoded || '/_manifest.json' END AS manifest_key,
       CASE WHEN error IS NULL THEN project || '/' || encoded END AS artifact_dir,
       error
FROM k
"""

# Manifests whose session folder equals a tracked session id, raw or encoded; the smallest matching id.
SELECT_SESSIONS_SQL = _MANIFESTS + """
, ids AS (SELECT DISTINCT session_id AS id FROM ship_progress),
forms AS (SELECT id, id AS form FROM ids UNION SELECT id, """ + _escaped("id") + """ FROM ids)
SELECT k.key, k.project_dir, k.session_id, min(f.id) AS matched_id
FROM k JOIN forms f ON f.form = k.session_id
GROUP BY ALL
"""

# Session ids used under more than one cwd, with their event counts.
SESSION_ID_COLLISIONS_SQL = """
WITH per AS (SELECT DISTINCT cwd, session_id, seq FROM agent_events),
s AS (SELECT cwd, session_id, count(*) AS events FROM per GROUP BY ALL)
SELECT session_id, count(*) AS n_cwds, sum(events) AS events, list_sort(list(cwd), 'ASC', 'NULLS FIRST') AS cwds
FROM s GROUP BY session_id HAVING count(*) > 1
"""

# One JSONL body per part of at most 100 events: header line, event lines in seq order, newline.
RENDER_PARTS_SQL = """
WITH log AS (""" + EVENT_LOG_SQL + """),
h AS (""" + CANONICAL_HEADERS_SQL + """),
n AS (SELECT *, (row_number() OVER (PARTITION BY cwd, session_id ORDER BY seq) - 1) // 100 AS part_no FROM log),
l AS (
  SELECT *, '{"type":' || to_json(type) || ',"seq":' || seq || coalesce(',"time":' || time, '')
            || CASE WHEN data IS NULL THEN '' WHEN valid THEN ',"data":' || data ELSE ',"data":' || to_json(data) END
            || '}' AS line
  FROM n
), p AS (
  SELECT l.cwd, l.session_id, min(seq) AS seq_start, max(seq) AS seq_end, count(*) + 1 AS n_lines,
         any_value(h.header_line) || chr(10) || string_agg(line, chr(10) ORDER BY seq) || chr(10) AS body
  FROM l JOIN h ON h.cwd IS NOT DISTINCT FROM l.cwd AND h.session_id = l.session_id
  GROUP BY l.cwd, l.session_id, part_no
)
SELECT *, CAST(length(body) + length(regexp_replace(body, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS BIGINT) AS body_units FROM p
"""

# Audit errors and each valid manifest's remote log: its segment objects concatenated in array order.
_REMOTE_LOGS = _MANIFESTS + """
, first_obj AS (
  SELECT key, 'segment ' || coalesce(seg_key, 'undefined')
              || CASE WHEN problem = 'missing' THEN ' is missing'
                      ELSE ' is ' || stored_bytes || ' bytes, manifest says ' || coalesce(CAST(listed_bytes AS VARCHAR), 'undefined') END AS error
  FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY pos) AS rn FROM objects) WHERE rn = 1
), audit AS (
  SELECT r.key, r.project_dir, r.session_id, coalesce(r.error, fmt.error, tiling.error, first_obj.error) AS error
  FROM r LEFT JOIN fmt ON fmt.key = r.key LEFT JOIN tiling ON tiling.key = r.key LEFT JOIN first_obj ON first_obj.key = r.key
), remote AS (
  SELECT a.key, coalesce(unhex(string_agg(hex(o.content), '' ORDER BY e.pos)), unhex('')) AS bytes
  FROM audit a LEFT JOIN e ON e.key = a.key LEFT JOIN stored_objects o ON o.object_key = e.seg_key
  WHERE a.error IS NULL GROUP BY a.key
), plan AS (
  SELECT a.project_dir, a.session_id,
         CASE WHEN a.error IS NOT NULL THEN 'error'
              WHEN d.doc.watermark = 0 THEN 'skipped'
              WHEN l.content IS NULL THEN 'restored'
              WHEN l.content = rm.bytes THEN 'skipped'
              WHEN octet_length(l.content) < octet_length(rm.bytes) AND starts_with(hex(rm.bytes), hex(l.content)) THEN 'appended'
              ELSE 'conflict' END AS status,
         CASE WHEN a.error IS NOT NULL OR d.doc.watermark = 0 THEN 0
              WHEN l.content IS NULL OR l.content = rm.bytes THEN octet_length(rm.bytes)
              WHEN octet_length(l.content) < octet_length(rm.bytes) AND starts_with(hex(rm.bytes), hex(l.content))
                THEN octet_length(rm.bytes) - octet_length(l.content)
              ELSE 0 END AS bytes,
         CASE WHEN a.error IS NOT NULL THEN a.error
              WHEN d.doc.watermark = 0 THEN 'nothing shipped yet'
              WHEN l.content IS NULL THEN NULL
              WHEN l.content = rm.bytes THEN 'already in sync'
              WHEN octet_length(l.content) < octet_length(rm.bytes) AND starts_with(hex(rm.bytes), hex(l.content)) THEN NULL
              ELSE 'local copy diverged' END AS reason
  FROM audit a
  LEFT JOIN d ON d.key = a.key
  LEFT JOIN remote rm ON rm.key = a.key
  LEFT JOIN local_artifacts l ON l.path = '/var/lib/agent/sessions/' || a.project_dir || '/' || a.session_id || '/session.jsonl.zstd'
)
"""

# Length and digest of every valid manifest's remote log.
ASSEMBLE_ARTIFACTS_SQL = _REMOTE_LOGS + """
SELECT a.project_dir, a.session_id, octet_length(rm.bytes) AS length, sha256(rm.bytes) AS sha256
FROM audit a JOIN remote rm ON rm.key = a.key
"""

# Dry-run restore decision of every manifest against the local logs under /var/lib/agent/sessions.
PLAN_RESTORE_SQL = _REMOTE_LOGS + "SELECT project_dir, session_id, status, bytes, reason FROM plan"

# Counts of the dry-run decisions and whether the run is ok.
RESTORE_SUMMARY_SQL = _REMOTE_LOGS + """
SELECT count(*) FILTER (WHERE status = 'restored') AS restored, count(*) FILTER (WHERE status = 'appended') AS appended,
       count(*) FILTER (WHERE status = 'skipped') AS skipped, count(*) FILTER (WHERE status = 'conflict') AS conflict,
       count(*) FILTER (WHERE status = 'error') AS error, count(*) AS total,
       count(*) FILTER (WHERE status IN ('conflict', 'error')) = 0 AND count(*) > 0 AS ok
FROM plan
"""

# Every manifest at prefix/project/session/_manifest.json, parsed; unreadable ones keep only their error.
READ_MANIFESTS_SQL = _MANIFESTS + """
, full_doc AS (
  SELECT key, from_json(body, '{"version":"BIGINT","writerId":"VARCHAR","watermark":"BIGINT","updatedAt":"VARCHAR",
                               "format":{"kind":"VARCHAR","sessionFormatVersion":"BIGINT"},
                               "segments":[{"key":"VARCHAR","offsetStart":"BIGINT","offsetEnd":"BIGINT","bytes":"BIGINT","uploadedAt":"VARCHAR"}]}') AS doc
  FROM r WHERE error IS NULL
)
SELECT r.key, r.project_dir, r.session_id, CAST(f.doc.version AS INTEGER) AS version, f.doc.format.kind AS kind,
       CAST(f.doc.format.sessionFormatVersion AS INTEGER) AS session_format_version, f.doc.writerId AS writer_id,
       f.doc.watermark AS watermark,
       CASE WHEN r.error IS NULL THEN coalesce(list_transform(f.doc.segments, lambda s: {'key': s.key, 'offset_start': s.offsetStart,
                                   'offset_end': s.offsetEnd, 'bytes': s.bytes,
                                   'uploaded_at': TRY_CAST(s.uploadedAt AS TIMESTAMPTZ)}), []) END AS segments,
       TRY_CAST(f.doc.updatedAt AS TIMESTAMPTZ) AS updated_at, r.error
FROM r LEFT JOIN full_doc f ON f.key = r.key
"""

# Parts of at most 100 events of every log session with their object keys, header line and the
# reason a part cannot be archived (no header, empty cwd, unsafe id).
_PART_PLAN = """
WITH log AS (""" + EVENT_LOG_SQL + """),
h AS (""" + CANONICAL_HEADERS_SQL + """),
sess AS (SELECT DISTINCT cwd, session_id FROM log),
k AS (
  SELECT cwd, session_id,
         CASE WHEN cwd = '' THEN 'empty cwd' WHEN session_id IN ('.', '..') THEN 'unsafe id' END AS key_error,
         CASE WHEN cwd IS NULL THEN '_no-cwd'
              ELSE '--' || substring(coalesce(nullif(regexp_replace(""" + _escaped("regexp_replace(cwd, '[/\\\\:]+', '-', 'g')") + """, '^-+', ''), ''), 'root'), 1, 251) || '--'
         END AS project,
         """ + _escaped("session_id") + """ AS encoded
  FROM sess
), n AS (SELECT *, (row_number() OVER (PARTITION BY cwd, session_id ORDER BY seq) - 1) // 100 AS part_no FROM log),
l AS (
  SELECT *, '{"type":' || to_json(type) || ',"seq":' || seq || coalesce(',"time":' || time, '')
            || CASE WHEN data IS NULL THEN '' WHEN valid THEN ',"data":' || data ELSE ',"data":' || to_json(data) END
            || '}' AS line
  FROM n
), p AS (
  SELECT cwd, session_id, part_no, min(seq) AS seq_start, max(seq) AS seq_end, count(*) AS n_events,
         string_agg(line, chr(10) ORDER BY seq) AS events_text
  FROM l GROUP BY ALL
), plan AS (
  SELECT CASE WHEN k.key_error IS NULL
              THEN 'trajectories/' || k.project || '/' || k.encoded || '/' || p.seq_start || '-' || p.seq_end || '.jsonl' END AS key,
         p.cwd, p.session_id, p.seq_start, p.seq_end, p.n_events,
         coalesce(h.header_line || chr(10), '') || p.events_text || chr(10) AS body,
         CASE WHEN h.session_id IS NULL THEN 'no header' ELSE k.key_error END AS error
  FROM p
  JOIN k ON k.cwd IS NOT DISTINCT FROM p.cwd AND k.session_id = p.session_id
  LEFT JOIN h ON h.cwd IS NOT DISTINCT FROM p.cwd AND h.session_id = p.session_id
), receipts AS (
  SELECT key, cwd, session_id, seq_start, seq_end, n_events, error IS NULL AS ok, error FROM plan
)
"""

# One receipt per part of the archive run into a working store.
ARCHIVE_PARTS_SQL = _PART_PLAN + "SELECT * FROM receipts"

# Receipts of putting every archivable part's body at its key.
WRITE_PARTS_SQL = _PART_PLAN + "SELECT key, CAST(strlen(body) AS BIGINT) AS bytes, true AS ok, CAST(NULL AS VARCHAR) AS error FROM plan WHERE error IS NULL"

# Status of the part archive: parts and events put or refused, events beyond 10000 per session,
# sessions, and the last key put and last error by key order.
PUSH_STATUS_SQL = _PART_PLAN + """
SELECT count(*) FILTER (WHERE ok) AS uploaded_parts, count(*) FILTER (WHERE NOT ok) AS failed_parts,
       coalesce(sum(n_events) FILTER (WHERE ok), 0) AS uploaded_events,
       coalesce(sum(n_events) FILTER (WHERE NOT ok), 0) AS failed_events,
       CAST(0 AS BIGINT) AS dropped_events, CAST(0 AS BIGINT) AS buffered_events,
       count(DISTINCT {'cwd': cwd, 'session_id': session_id}) AS sessions,
       max(key) FILTER (WHERE ok) AS last_uploaded_key,
       arg_max(error, key) FILTER (WHERE NOT ok) AS last_error
FROM receipts
"""
