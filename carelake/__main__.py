"""Command line: run the cleansing job or any named job on a Spark cluster.

    spark-submit carelake/__main__.py cleanse RAW_DIR OUT_DIR [--as-of DATE] [--intended]
                                          [--fmt parquet|csv] [--cluster-labs]
    spark-submit carelake/__main__.py job NAME RAW_DIR [--out PATH]
    spark-submit carelake/__main__.py publish RAW_DIR [--database NAME]
    python -m carelake list

``cleanse`` writes the five cleansed tables and prints the rows written, the
patient NULL counts and the admission type distribution. ``job`` runs one job
from ``carelake.jobs`` and writes its result as Parquet to ``--out`` (replacing
it) or prints the first rows. ``publish`` cleanses, registers the five tables
and the report views in a SQL database and prints the rows SQL sees. Spark's
web UI stays off; enable the event log for stage and task times.
"""

from __future__ import annotations

import argparse
import inspect
import json

from carelake import jobs
from carelake.plans import cleansing


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carelake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("cleanse", help="cleanse the raw extracts into Parquet tables")
    c.add_argument("raw_dir")
    c.add_argument("out_dir")
    c.add_argument("--as-of", default=cleansing.AS_OF, help="date ages are measured at")
    c.add_argument("--intended", action="store_true",
                   help="use the intended diagnosis rule instead of the legacy one")
    c.add_argument("--fmt", default="parquet", choices=("parquet", "csv"))
    c.add_argument("--cluster-labs", action="store_true",
                   help="sort each lab file by test and time for faster per-test reads")
    j = sub.add_parser("job", help="run one named job")
    j.add_argument("name", choices=_job_names())
    j.add_argument("raw_dir")
    j.add_argument("--out", help="Parquet folder to write the result to")
    pub = sub.add_parser("publish", help="cleanse and register the tables and report views")
    pub.add_argument("raw_dir")
    pub.add_argument("--database", help="SQL database; the current one by default")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return

    from pyspark.sql import SparkSession

    # Batch runs keep Spark's web UI off (stage times are in the event log) and
    # skip recording a Python call site for every column expression.
    spark = (SparkSession.builder.appName(f"carelake-{args.command}")
             .config("spark.ui.enabled", "false")
             .config("spark.python.sql.dataFrameDebugging.enabled", "false")
             .getOrCreate())
    if args.command == "publish":
        jobs.register_external_tables(spark, args.raw_dir, args.database).show(truncate=False)
    elif args.command == "cleanse":
        cluster = {"labevents": ("itemid", "charttime")} if args.cluster_labs else None
        run = cleansing.run_cleansing(spark, args.raw_dir, args.out_dir, as_of=args.as_of,
                                      as_written=not args.intended, fmt=args.fmt,
                                      cluster_by=cluster)
        print(json.dumps({"rows_written": run.rows_written, "patient_nulls": run.patient_nulls,
                          "outputs": run.outputs}, indent=2))
        run.admission_types.show(truncate=False)
    else:
        result = getattr(jobs, args.name)(spark, args.raw_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
            print(f"wrote {args.name} to {args.out}")
        else:
            result.show(truncate=False)


if __name__ == "__main__":
    main()
