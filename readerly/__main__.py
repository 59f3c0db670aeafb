"""Run a job by name: ``python -m readerly <job> <snapshot folder> [options]``.

Examples::

    python -m readerly book_details /data/snapshot --show 20
    python -m readerly apply_event_log /data/snapshot --output /data/versions --version 7
    python -m readerly followers_page /data/snapshot --save /data/read/followers_page
"""

from __future__ import annotations

import argparse
import inspect

from readerly.plans import changes, read_models, reads, recommendations, streams
from readerly.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for module in (reads, changes, recommendations, read_models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                returns = str(sig.return_annotation)
                if list(sig.parameters)[:2] == ["spark", "folder"] and returns.endswith("DataFrame"):
                    jobs[name] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="readerly", description="Run a readerly job on a snapshot folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding <table>.parquet datasets")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--output", help="publish new table versions under this folder (jobs that write tables)")
    parser.add_argument("--version", default="1", help="version number to publish")
    parser.add_argument("--save", help="write the job's result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args()
    spark = build_session(args.master, app_name=f"readerly-{args.job}")
    job = jobs[args.job]
    kwargs = {}
    if args.output and "output" in inspect.signature(job).parameters:
        kwargs = {"output": args.output, "version": args.version}
    result = job(spark, args.folder, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
