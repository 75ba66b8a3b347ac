"""Copies of a session's log on several machines: the newest is kept, and no line of the others is lost."""

import zstandard
from trajlake import schemas
from trajlake.operators.machines import reconcile_machine_logs

COLUMNS = ("machine", "path", "project_dir", "session_id", "kept", "lines", "last_ms", "common_lines", "lost_lines")


def time_of(line):
    import json

    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value.get("time") if isinstance(value, dict) else None


def test_no_logs(spark, tmp_path):
    none = spark.createDataFrame([], schemas.MACHINE_LOGS)
    assert reconcile_machine_logs(none, f"{tmp_path}/root", f"{tmp_path}/lost").collect() == []
