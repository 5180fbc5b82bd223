"""Run one named job from the command line and write its result as Parquet.

    python -m cambio arbitrage.arbitrage_snapshot /data/fx /data/out/top3
    spark-submit --py-files cambio.zip cambio/__main__.py features.training_set /data/fx /data/out/examples

The job is ``<module>.<function>`` of ``cambio.plans``; it reads the tables of
``data_dir`` and its result is written to ``output`` (``--format`` and ``--mode``
are passed to Spark's writer).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The plan function called ``<module>.<function>``, or an error listing the choices."""
    module_name, _, func_name = name.partition(".")
    module = importlib.import_module(f"cambio.plans.{module_name}")
    func = getattr(module, func_name, None)
    if func is None or not inspect.isfunction(func) or func_name.startswith("_"):
        choices = sorted(
            n for n, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not n.startswith("_")
        )
        raise SystemExit(f"no job {name!r}; {module_name} has: {', '.join(choices)}")
    return func


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cambio", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plan function, e.g. arbitrage.arbitrage_snapshot")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"cambio {args.job}").getOrCreate()
    job(spark, args.data_dir).write.format(args.format).mode(args.mode).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
