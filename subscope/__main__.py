"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files subscope.zip subscope/__main__.py arr_bridge /data/saas /lake/arr
    python -m subscope mrr_point_in_time /data/saas /lake/pit --param as_of=2025-06-30

The job is any function of ``(spark, folder, ...)`` in ``subscope.plans``;
``--param name=value`` passes a keyword parameter, converted to the type of
its default (dates stay ISO strings).  The session is the one the cluster
provides; the library's settings (UTC, adaptive execution) are applied only
where the submitter left them unset.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from subscope.plans import builds, business, checks, churn, incremental, prepare, product, reports, revenue, streams
from subscope.session import DEFAULT_CONF

MODULES = [revenue, product, business, checks, prepare, churn, builds, incremental, reports, streams]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of ``(spark, base_dir, ...)`` in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "base_dir"]):
                found[name] = fn
    return found


def session(app_name: str = "subscope") -> SparkSession:
    """The submitter's session, with library settings only where unset."""
    conf = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    for key, value in DEFAULT_CONF.items():
        if not conf.contains(key):
            builder = builder.config(key, value)
    return builder.getOrCreate()


def _params(job: Callable[..., DataFrame], pairs: list[str],
            parser: argparse.ArgumentParser) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments typed like each parameter's default."""
    signature = inspect.signature(job).parameters
    out: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in signature:
            parser.error(f"{job.__name__} has no parameter {name!r}")
        default = signature[name].default
        if isinstance(default, bool):
            out[name] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[name] = type(default)(value)
        else:
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m subscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, for example arr_bridge")
    parser.add_argument("input", help="folder holding the input Parquet tables")
    parser.add_argument("output", help="Parquet path the result is written to (replaced)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword parameter of the job, repeatable")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(available))}")
    job = available[args.job]
    spark = session()
    result = job(spark, args.input, **_params(job, args.param, parser))
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
