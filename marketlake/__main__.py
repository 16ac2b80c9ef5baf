"""Run one job from the command line and store its answer as Parquet.

    python -m marketlake top_gainers /data/landing --out /data/answers/top_gainers --set k=5

or through spark-submit, shipping the package with ``--py-files`` and running
``marketlake/__main__.py`` with the same arguments. Arguments given with
``--set name=value`` are read as Python literals when they parse as one
(numbers, lists, None), else as text.
"""

from __future__ import annotations

import argparse
import ast
import inspect

from pyspark.sql import SparkSession

from marketlake.plans import (
    archive,
    cleaning,
    derivatives,
    equities,
    filings,
    indices,
    landing,
    quarantine,
    snapshots,
    streams,
)

MODULES = (equities, indices, derivatives, snapshots, cleaning, landing, archive, filings, quarantine, streams)


def jobs() -> dict:
    """Every public job of the plans modules: functions taking (spark, root, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def literal(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="marketlake", description="Run one marketlake job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="write the answer here as Parquet (otherwise show it)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a job argument")
    args = parser.parse_args(argv)
    kwargs = {}
    for item in args.set:
        name, _, value = item.partition("=")
        kwargs[name] = literal(value)
    spark = SparkSession.builder.appName(f"marketlake-{args.job}").getOrCreate()
    answer = registry[args.job](spark, args.root, **kwargs)
    if args.out:
        answer.write.mode("overwrite").parquet(args.out)
    else:
        answer.show(50, truncate=False)


if __name__ == "__main__":
    main()
