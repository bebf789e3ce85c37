"""Streaming jobs: the result after several batches and a restart equals the batch job."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from adlens.plans import identity, profiles, reports
from adlens.streaming import jobs

from conftest import assert_same_rows, rows_of_spark

TABLES = ["app_dict_lines", "device_dict_lines", "stopword_lines", "area_cache"]


def split_copy(src_dir: str, parts: int) -> tuple[str, list[str]]:
    """A folder whose dictionaries link to the source and whose bid_events is cut into
    ``parts`` files; returns the folder and the event files, oldest first."""
    root = tempfile.mkdtemp(prefix="adlens-stream-")
    for t in TABLES:
        os.symlink(os.path.join(src_dir, f"{t}.parquet"), os.path.join(root, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src_dir, "bid_events.parquet"))
    n = table.num_rows
    files = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        files.append((os.path.join(root, f"part-{i:03d}.parquet"), table.slice(lo, hi - lo)))
    return root, files


def publish(files, upto: int, events_dir: str) -> None:
    os.makedirs(events_dir, exist_ok=True)
    for i, (path, tbl) in enumerate(files[:upto]):
        target = os.path.join(events_dir, os.path.basename(path))
        if not os.path.exists(target):
            pq.write_table(tbl, target)
            os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("job,batch", [
    ("stream_kpi_by_region", "kpi_by_region"),
    ("stream_kpi_by_hour", None),
    ("stream_user_profiles", "user_profiles"),
    ("stream_identity_components", "identity_components"),
])
def test_stream_restart_equals_batch(spark, sf_dir, job, batch):
    root, files = split_copy(sf_dir, 4)
    events_dir = os.path.join(root, "bid_events.parquet")
    work = tempfile.mkdtemp(prefix="adlens-stream-work-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    fn = getattr(jobs, job)
    publish(files, 2, events_dir)
    fn(spark, root, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    publish(files, 4, events_dir)
    fn(spark, root, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    got = fn(spark, root, out=out, checkpoint=ckpt, max_files_per_trigger=1)
    if batch is None:
        from adlens.operators.funnel import funnel_report
        ev = spark.read.parquet(os.path.join(sf_dir, "bid_events.parquet"))
        want = funnel_report(ev, [jobs.hour_key()])
    else:
        module = {"kpi_by_region": reports, "user_profiles": profiles,
                  "identity_components": identity}[batch]
        want = getattr(module, batch)(spark, sf_dir)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_stream_profiles_refresh_day_history(spark, sf_dir):
    from adlens.operators.tags import serialize_profiles
    from adlens.sinks.history import read_history
    root, files = split_copy(sf_dir, 3)
    events_dir = os.path.join(root, "bid_events.parquet")
    work = tempfile.mkdtemp(prefix="adlens-stream-hist-")
    out, ckpt, hist = (os.path.join(work, n) for n in ("out", "ckpt", "history"))
    publish(files, 3, events_dir)
    got = jobs.stream_user_profiles(spark, root, out=out, checkpoint=ckpt, history=hist,
                                    day="2026-12-08", max_files_per_trigger=1)
    stored = read_history(spark, hist).select("user_key", "tags")
    assert_same_rows(rows_of_spark(stored), rows_of_spark(serialize_profiles(got)))
