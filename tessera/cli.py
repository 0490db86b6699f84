"""Run one job from the command line.

    python -m tessera.cli words.word_count_table /data/tables --show 20
    spark-submit tessera/cli.py county.county_top3_per_state /data/tables --out /data/out/top3

The job is ``<module>.<function>`` of :mod:`tessera.plans`; it reads its
tables from the given folder.  The result is shown, or written as Parquet to
``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def resolve(job: str):
    """The job function named ``<module>.<function>`` in ``tessera.plans``."""
    module_name, _, func_name = job.partition(".")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    fn = getattr(module, func_name, None)
    if fn is None or func_name.startswith("_"):
        raise SystemExit(f"unknown job {job}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tessera job.")
    parser.add_argument("job", help="<module>.<function>, e.g. words.word_count_table")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
