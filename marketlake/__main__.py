"""Run one job and write its result: ``python -m marketlake JOB DATA_DIR --output PATH``.

Under ``spark-submit`` the session (master, memory, checkpoint folder) comes from the
submit settings. Without ``--output`` the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from marketlake.jobs import gold, loads, quality


def available_jobs() -> dict:
    """Job name -> function of ``(spark, data_dir, ...)`` across the job modules."""
    jobs = {}
    for module in (quality, loads, gold):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            takes_inputs = list(sig.parameters)[:2] == ["spark", "data_dir"]
            if fn.__module__ == module.__name__ and takes_inputs and returns_frame and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def parse_value(parameter: inspect.Parameter, value: str):
    """Command-line text as the type that the job's parameter declares or defaults to."""
    kind = f"{parameter.annotation} {type(parameter.default).__name__}"
    if parameter.name == "symbols" or "list" in kind:
        return [v for v in value.split(",") if v]
    if parameter.name == "moment":
        return dt.datetime.fromisoformat(value)
    if "date" in kind or parameter.name in ("as_of", "batch_date"):
        return dt.date.fromisoformat(value)
    return int(value) if "int" in kind else value


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding bar_feed.parquet, fetch_runs.parquet, ...")
    parser.add_argument("--output", help="write the result here (replaced if present)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--as-of", help="reporting date (YYYY-MM-DD) for jobs that take one")
    parser.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's keyword argument, e.g. ticker=ABCD or symbols=A,B (repeatable)",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"marketlake-{args.job}").getOrCreate()
    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {"as_of": parse_value(accepted["as_of"], args.as_of)} if args.as_of and "as_of" in accepted else {}
    for item in args.param:
        name, _, value = item.partition("=")
        if name not in accepted:
            parser.error(f"{args.job} takes no parameter {name!r}")
        kwargs[name] = parse_value(accepted[name], value)
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
