"""Run one job from the command line or through spark-submit.

    python -m skyfold fares.carrier_mean_fare INPUT OUTPUT
    python -m skyfold fares.carrier_mean_fare INPUT OUTPUT --flight-files
    python -m skyfold routing.route_planner INPUT OUTPUT --text route_requests=FILE --text known_misses=FILE
    python -m skyfold delay.score_delivered_flights INPUT OUTPUT --text flight_lines=FOLDER --set truth_path=FILE

INPUT is a data folder with Parquet tables or, with ``--flight-files``, a folder of delivered
monthly CSV files, plain or gzip, whose sound flights become the ``flights`` table. ``--text`` takes
any other table from text files. ``--set`` passes an argument of the job. OUTPUT gets what the job
writes; the result of a job that writes nothing itself is stored there as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from skyfold.session import run_dir
from skyfold.sources.text_tables import read_text_table

_KINDS = {"int": int, "float": float, "bool": lambda text: text.lower() == "true"}


def _argument(job, name: str, text: str):
    """``text`` as the type that the job's parameter ``name`` is declared with."""
    parameters = inspect.signature(job).parameters
    if name not in parameters:
        raise SystemExit(f"{job.__name__} has no argument {name!r}; it takes {', '.join(list(parameters)[2:])}")
    return _KINDS.get(str(parameters[name].annotation).removesuffix(" | None"), str)(text)


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skyfold", description="Run one job of skyfold.plans.")
    parser.add_argument("job", help="module and function, such as fares.carrier_mean_fare")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--flight-files", action="store_true", help="INPUT holds delivered CSV files")
    parser.add_argument("--text", action="append", default=[], metavar="TABLE=PATH", help="read a table from text files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    given = parser.parse_args(args)
    module, _, name = given.job.partition(".")
    job = getattr(importlib.import_module(f"skyfold.plans.{module}"), name)
    options = {k: _argument(job, k, v) for k, _, v in (pair.partition("=") for pair in given.set)}
    texts = dict(pair.split("=", 1) for pair in given.text) | ({"flights": given.input} if given.flight_files else {})
    spark = SparkSession.builder.appName(f"skyfold {given.job}").getOrCreate()
    measure = {"measure": options["measure"]} if "measure" in options else {}
    for table, path in texts.items():
        place = run_dir(spark, f"text-{table}")
        read_text_table(spark, table, path, **measure).write.parquet(place)
        spark.conf.set(f"skyfold.table.{table}", place)
    try:
        if "out_dir" in inspect.signature(job).parameters:
            job(spark, given.input, out_dir=given.output, **options)
        else:
            job(spark, given.input, **options).write.mode("overwrite").parquet(given.output)
    finally:  # the session may go on after this job
        for table in texts:
            spark.conf.unset(f"skyfold.table.{table}")


if __name__ == "__main__":
    main()
