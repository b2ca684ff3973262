"""Run one job from the command line and save its result as Parquet.

    python -m marketbars <job> <tables_dir> <output_dir> [--master local[*]]

``<job>`` is the name of a job in ``marketbars.plans`` (see the README);
``spark.checkpoint.dir`` should name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect

from marketbars.plans import history, indicators, landed, loading, model, reports, sessions, snapshot, streams

MODULES = [landed, history, sessions, indicators, reports, loading, snapshot, streams, model]


def jobs() -> dict:
    """Every public job: a function of (spark, tables_dir) defined in a plans module."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            optional = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"] and optional):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.appName(f"marketbars-{args.job}")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "true" if args.ui else "false"))
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    jobs()[args.job](spark, args.tables_dir).write.parquet(args.output_dir)
    spark.stop()


if __name__ == "__main__":
    main()
