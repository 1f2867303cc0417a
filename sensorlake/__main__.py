"""Run one job from the command line.

    python -m sensorlake <job> <data_dir> [--show N] [--out PATH] [--master URL]

``<job>`` is a function name from ``sensorlake.plans`` (reports, messages,
training, monitoring, streams), e.g. ``sensor_stats`` or ``ingest_messages``.
The result is shown (``--show``) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["reports", "messages", "training", "monitoring", "streams"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"sensorlake.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="sensorlake", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    from sensorlake.session import build_session
    spark = build_session(f"sensorlake-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
