"""Run a job from the command line.

    python -m sensorflow list
    python -m sensorflow run <job> <folder of tables> [--out PATH] [--show N] [--master URL]

``run`` prints the first rows of the job's result, or writes the whole result
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from .plans import batches, history, models, readings, refits, results, service, topic

JOBS = {
    name[:-len("_job")]: getattr(module, name)
    for module in (readings, models, batches, results, service, topic, history, refits)
    for name in dir(module)
    if name.endswith("_job") and callable(getattr(module, name))
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sensorflow", description="Telemetry jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    from .session import build_session

    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
