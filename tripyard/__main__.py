"""Run one job from the command line.

    python -m tripyard <job> <data_dir> [--output PATH] [--show N]
    spark-submit --py-files tripyard.zip tripyard/__main__.py <job> <data_dir> ...

The job runs on the session ``spark-submit`` (or the default builder) provides; with
``--output`` its result is written as Parquet, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripyard.plans import jobs
from tripyard.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and code is not None
                    and fn.__module__ == module.__name__
                    and code.co_varnames[:2] == ("spark", "data_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tripyard", description="Run a tripyard job over a folder of raw tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripyard-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
