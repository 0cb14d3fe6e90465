"""Command line: ``python -m agora JOB ROOT [--param VALUE ...] [--save FOLDER] [--show N]``.

Runs one job of ``agora.plans`` (or ``agora.streaming``) over the tables under
ROOT. Extra ``--name value`` pairs become keyword parameters of the job, for
example ``--start 2025-03-02 --end 2025-04-28``. ``--save`` writes the result as
Parquet to a new folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = (
    "agora.plans.account_jobs",
    "agora.plans.audit_jobs",
    "agora.plans.refresh_jobs",
    "agora.plans.repair_jobs",
    "agora.plans.search_jobs",
    "agora.plans.topic_jobs",
    "agora.plans.report_jobs",
    "agora.plans.rules_jobs",
    "agora.plans.activity_jobs",
    "agora.plans.integrity_jobs",
    "agora.plans.feed_jobs",
    "agora.plans.load_jobs",
    "agora.plans.analytics_jobs",
    "agora.plans.building_blocks",
)

STREAM_JOBS = {
    "streaming_daily_action_counts": ("feed_streams", "daily_action_counts"),
    "streaming_hourly_visitors": ("feed_streams", "hourly_visitors"),
    "streaming_error_alerts": ("feed_streams", "error_alerts"),
    "streaming_first_visits": ("feed_streams", "first_visits"),
    "streaming_login_state": ("feed_streams", "login_state"),
    "streaming_session_windows": ("feed_streams", "session_windows"),
    "streaming_login_attacks": ("login_attacks", "login_attacks"),
}


def find_job(name: str):
    """The job function called ``name`` in the job modules."""
    if name in STREAM_JOBS:
        module_name, job = STREAM_JOBS[name]
        return getattr(importlib.import_module(f"agora.streaming.{module_name}"), job)
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module_name:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m agora", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    parser.add_argument("--master", help="Spark master, when not set by the environment")
    args, extra = parser.parse_known_args(argv)
    if len(extra) % 2 or any(not k.startswith("--") for k in extra[::2]):
        parser.error("job parameters must be given as --name value pairs")
    params = {k[2:].replace("-", "_"): v for k, v in zip(extra[::2], extra[1::2])}

    from agora.session import build_session

    spark = build_session(master=args.master)
    result = find_job(args.job)(spark, args.root, **params)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
