"""Command line: ``python -m tidelake <command> ...``.

Commands:

* ``daily --inbox DIR --lake DIR --database NAME --load-date YYYY-MM-DD`` -
  land, stage, register, run Q1-Q3 and save their results for one day.
* ``backfill --raw DIR --staged DIR --progress DIR`` - stage every raw load,
  resumably.
* ``register --staged DIR --database NAME`` - register the staged tables.
* ``land --inbox DIR --raw DIR --load-date YYYY-MM-DD`` - land one day's exports,
  with ``--branch NAME`` beside those of other branches.
* ``stage --raw DIR --staged DIR --load-date YYYY-MM-DD`` - stage one landed day.
* ``sql --database NAME --query TEXT`` - run SQL against registered tables
  and print the first rows, or with ``--output DIR`` save the complete result.

Uses the active session's master (``spark-submit``) or a local one.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tidelake.session import apply_job_conf, local_session


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        apply_job_conf(active)
        return active
    return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidelake")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily")
    daily.add_argument("--inbox", required=True)
    daily.add_argument("--lake", required=True)
    daily.add_argument("--database", required=True)
    daily.add_argument("--load-date", required=True)
    backfill = sub.add_parser("backfill")
    backfill.add_argument("--raw", required=True)
    backfill.add_argument("--staged", required=True)
    backfill.add_argument("--progress", required=True)
    backfill.add_argument("--batch-days", type=int, default=16)
    register = sub.add_parser("register")
    register.add_argument("--staged", required=True)
    register.add_argument("--database", required=True)
    sql = sub.add_parser("sql")
    sql.add_argument("--database", required=True)
    sql.add_argument("--query", required=True)
    sql.add_argument("--rows", type=int, default=20)
    sql.add_argument("--output")
    land = sub.add_parser("land")
    stage = sub.add_parser("stage")
    land.add_argument("--branch")
    for command, folders in ((land, ("--inbox", "--raw")), (stage, ("--raw", "--staged"))):
        for name in (*folders, "--load-date"):
            command.add_argument(name, required=True)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "daily":
        from tidelake.plans.daily import run_daily_load

        print(json.dumps(run_daily_load(spark, args.inbox, args.lake, args.database, args.load_date)))
    elif args.command == "backfill":
        from tidelake.plans.staging import backfill as run_backfill

        done = run_backfill(spark, args.raw, args.staged, args.progress, batch_days=args.batch_days)
        print(json.dumps({"staged_days": done.count()}))
    elif args.command == "register":
        from tidelake.sources.catalog import register_tables

        print(json.dumps(register_tables(spark, args.database, args.staged)))
    elif args.command == "sql":
        from tidelake.sources.catalog import run_sql
        from tidelake.sources.results import save_sql_result

        if args.output:
            print(json.dumps({"path": save_sql_result(spark, args.database, args.query, args.output)}))
            return
        run_sql(spark, args.database, args.query).show(args.rows, truncate=False)
    elif args.command == "land":
        from tidelake.sources.inbox import land_exports

        landed = land_exports(spark, args.inbox, args.load_date, args.raw, branch=args.branch)
        print(json.dumps({item["entity"]: item["file_name"] for item in landed}))
    elif args.command == "stage":
        from tidelake.plans.staging import stage_entities

        print(json.dumps(stage_entities(spark, args.raw, args.staged, args.load_date, skip_missing=True)))


if __name__ == "__main__":
    main()
