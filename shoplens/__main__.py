"""Run one job from the command line.

    python -m shoplens JOB ROOT [--set NAME=VALUE ...] [--show N] [--out PATH] [--master local[*]]

JOB is a job name of ``shoplens.plans`` or ``shoplens.streaming`` (for
example ``orders_by_state`` or ``train_and_compare_models``), ROOT the folder
holding the catalog tables or the output of ``load_catalog``.  ``--set n=10``
passes a parameter of the job.  The result is shown, or written as Parquet to
PATH.
"""

from __future__ import annotations

import argparse
import ast
import sys

from .plans import analytics, behaviour, persons, recommender, reports, sales, several_features, training
from .streaming import jobs as streams

MODULES = (analytics, recommender, training, reports, persons, sales, behaviour, several_features, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def option(text: str) -> tuple[str, object]:
    """``n=10`` as a name and a value: a Python literal, or else text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--set", type=option, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    args = parser.parse_args(argv)
    from .session import build_session
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.root, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
