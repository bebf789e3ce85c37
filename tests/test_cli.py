"""The command line lists every job and runs one into a file."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from adlens.__main__ import available_jobs


def test_jobs_listed():
    jobs = available_jobs()
    for name in ["kpi_by_region", "user_profiles", "identity_components", "ingest_bid_log",
                 "stream_kpi_by_region", "audience_segments", "funnel_flags"]:
        assert name in jobs


def test_run_writes_output(data_root):
    work = tempfile.mkdtemp(prefix="adlens-cli-")
    out = os.path.join(work, "kpi")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-m", "adlens", "run", "kpi_totals",
                    "--base", os.path.join(data_root, "sf0.001"), "--out", out,
                    "--master", "local[2]", "--checkpoint-dir", os.path.join(work, "ckpt")],
                   check=True, env=env, capture_output=True, timeout=600)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
