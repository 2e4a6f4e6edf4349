"""Run one job from the command line.

    python -m skyledger <job> <data_dir> [--show N] [--output PATH]

``<job>`` is any job of :mod:`skyledger.plans` (for example
``cloud_cover_rank`` or ``history_batch_run``); ``--output`` writes the result
as Parquet, otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from skyledger.plans import history, ingest, live


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules."""
    jobs = {}
    for module in (history, ingest, live):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            public = not name.startswith("_") and name != "hourly"
            if public and fn.__module__ == module.__name__ and params == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="skyledger", description="Run one skyledger job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", help="write the result as Parquet here")
    args = parser.parse_args(argv)

    from skyledger.session import build_session

    spark = build_session(f"skyledger-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
