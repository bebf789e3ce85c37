"""Command line: run one job over a folder of tables and write or show its result.

    python -m adlens list
    python -m adlens run kpi_by_region --base /data/adlog --out /reports/kpi_by_region
    spark-submit --master yarn --py-files adlens.zip adlens/__main__.py run user_profiles --base /data/adlog

``--out`` writes Snappy Parquet (or ``--format json``); without it the first rows
are shown. The session's ``spark.checkpoint.dir`` is used for checkpoints and
staged outputs; ``--checkpoint-dir`` sets it when the cluster does not.
"""

from __future__ import annotations

import argparse
import sys

from adlens.models import audience
from adlens.plans import audiences, dictionaries, geo, identity, ingest, profiles, reports
from adlens.session import build_session
from adlens.streaming import jobs as streams

_MODULES = [reports, profiles, dictionaries, geo, ingest, identity, audiences, streams, audience]
_EXCLUDE = {"tag_inputs", "family_profile", "stream_funnel", "label_changes", "hour_key",
            "code_label", "region_counts", "region_count_lines", "held_out",
            "score_win_probability", "most_common_app_tag", "lookalike_scores"}


def available_jobs() -> dict:
    """Public ``(spark, base_dir)`` functions of the plan, streaming and model modules."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if (callable(fn) and not name.startswith("_") and name not in _EXCLUDE
                    and getattr(fn, "__module__", "") == mod.__name__
                    and not name.endswith("_report")):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "base_dir"):
                    out[name] = fn
    out["funnel_flags"] = reports.funnel_flags_query
    out.pop("funnel_flags_query", None)
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding one Parquet dataset per table")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "show"])
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.cmd == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = jobs[args.job](spark, args.base)
    if args.out and args.format != "show":
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
