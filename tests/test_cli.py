"""The command line runs a job over a tables folder and stores its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_run_job_writes_its_result(data_root, scratch):
    out = os.path.join(scratch, "bounds")
    env = {**os.environ, "PYTHONPATH": ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")}
    done = subprocess.run(
        [sys.executable, "-m", "postlens", "run", "date_bounds", f"{data_root}/sf0.001", out],
        env=env,
        capture_output=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr.decode()[-2000:]
    table = pq.read_table(out)
    assert table.num_rows == 1
    assert table.column_names == ["min_date", "max_date"]
