"""The command-line report runs end to end in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_report_command_writes_every_question(sf0001, scratch):
    out = f"{scratch}/report"
    env = {
        **os.environ,
        "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
        "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell",
    }
    done = subprocess.run(
        [sys.executable, "-m", "crashlens", "report", "--input", sf0001, "--output", out, "--format", "parquet",
         "--table", f"units={sf0001}/units.parquet"],
        capture_output=True, text=True, timeout=600, env=env,
        cwd=scratch,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "|question|position|value" in done.stdout.replace(" ", "")
    assert {str(q) for q in range(1, 11)} <= set(os.listdir(out))
    assert all(os.path.exists(f"{out}/{q}/_SUCCESS") for q in range(1, 11))
