"""Spark-native analytics over agent session trajectories.

The package turns raw agent event feeds into span tables, archives session
logs as JSONL parts or compressed segments with manifests, audits and
restores those archives, and reports on all of it -- every job expressed as
DataFrame operations that partition by session so they scale across a
cluster.
"""

SESSION_KEY = ["cwd", "session_id"]
ARCHIVE_KEY = ["project_dir", "session_id"]
