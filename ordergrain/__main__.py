"""Run one job from the command line.

    python -m ordergrain JOB FOLDER [--master local[8]] [--show 20] [--output PATH]

FOLDER holds the tables as ``<name>.parquet``.  ``--output`` writes the result
as Parquet to a new folder instead of printing it.  Jobs that write tables need
``spark.checkpoint.dir`` (``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from ordergrain import jobs
from ordergrain.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ordergrain", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ordergrain").setLevel(logging.INFO)  # what jobs report beside their result
    extra = dict(c.split("=", 1) for c in args.conf)
    spark = build_session(args.master, extra=extra)
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
