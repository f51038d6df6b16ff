"""Command line: run a migration, one stage, or the source checks.

    python -m keyshift migrate --source /data/hr --target /migrations/run1
    python -m keyshift migrate --source /data/hr --target /migrations/run1 --resume
    python -m keyshift stage migrate_employees --source /data/hr --show 20
    python -m keyshift ingest --source /data/delivered --out /data/hr
    python -m keyshift validate --source /data/hr

On a cluster, ship the package and submit this file:
``spark-submit --py-files keyshift.zip keyshift/__main__.py migrate ...``.
The session comes from the submit configuration; ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyshift.plans import audits, jobs, runner
from keyshift.plans.stages import STAGE_ORDER
from keyshift.sources.ingest import ingest_source_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keyshift")
    sub = parser.add_subparsers(dest="command", required=True)
    m = sub.add_parser("migrate", help="run every stage into a target folder")
    m.add_argument("--source", required=True)
    m.add_argument("--target", required=True)
    m.add_argument("--stages", nargs="*", default=list(STAGE_ORDER))
    m.add_argument("--resume", action="store_true", help="leave out finished stages, go on with a stopped load")
    s = sub.add_parser("stage", help="run one stage after its prerequisites and show its rows")
    s.add_argument("name", choices=list(STAGE_ORDER))
    s.add_argument("--source", required=True)
    s.add_argument("--show", type=int, default=20)
    i = sub.add_parser("ingest", help="clean delivered extracts into a folder of source tables")
    i.add_argument("--source", required=True)
    i.add_argument("--out", required=True)
    v = sub.add_parser("validate", help="count dangling references per source column")
    v.add_argument("--source", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"keyshift-{args.command}").getOrCreate()
    if args.command == "migrate":
        run = runner.open_run(spark, args.source, args.target).run(args.stages, args.resume)
        run.sizes().show(truncate=False)
        run.report().orderBy("stage", "outcome").show(200, truncate=False)
    elif args.command == "stage":
        getattr(jobs, args.name)(spark, args.source).show(args.show, truncate=80)
    elif args.command == "ingest":
        ingest_source_tables(spark, args.source, args.out).show(truncate=False)
    elif args.command == "validate":
        audits.validate_source_references(spark, args.source).show(50, truncate=False)


if __name__ == "__main__":
    main()
