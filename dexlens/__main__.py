"""Command line: ``python -m dexlens <command> ...``.

    refresh  --base DIR --out DIR [--as-of YYYY-MM-DD]
        The monthly batch run: clean the four exports, compute the fifteen result
        tables, store them by key under --out, print the stored key counts, stop.
    job NAME --base DIR --out DIR [--as-of YYYY-MM-DD]
        Run one batch job of dexlens.plans.jobs and write its result as parquet.
    stream {users,devices,applications,cross_feed,all} --out DIR
           (--kafka SERVERS | --path DIR [--pattern GLOB]) [--as-of YYYY-MM-DD] [--catch-up]
        Start streaming jobs; with --catch-up process what is available and stop,
        otherwise run every 30 seconds until a query stops. ``all`` keeps the fifteen
        result tables of the monthly refresh up to date.

Without --as-of, risk lists look back from today.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from dexlens.plans import jobs, refresh
from dexlens.session import build_session
from dexlens.streaming import jobs as streams
from dexlens.streaming import live


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dexlens")
    today = dt.datetime.now(dt.timezone.utc).date().isoformat()
    sub = parser.add_subparsers(dest="command", required=True)

    p_refresh = sub.add_parser("refresh")
    p_refresh.add_argument("--base", required=True)
    p_refresh.add_argument("--out", required=True)
    p_refresh.add_argument("--as-of", default=today)

    p_job = sub.add_parser("job")
    p_job.add_argument("name")
    p_job.add_argument("--base", required=True)
    p_job.add_argument("--out", required=True)
    p_job.add_argument("--as-of", default=today)

    p_stream = sub.add_parser("stream")
    p_stream.add_argument("which", choices=["users", "devices", "applications", "cross_feed", "all"])
    p_stream.add_argument("--out", required=True)
    p_stream.add_argument("--kafka")
    p_stream.add_argument("--path")
    p_stream.add_argument("--pattern")
    p_stream.add_argument("--as-of", default=today)
    p_stream.add_argument("--catch-up", action="store_true")

    args = parser.parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session("dexlens")

    if args.command == "refresh":
        refresh.monthly_refresh(spark, args.base, as_of=args.as_of, out_dir=args.out).show(truncate=False)
    elif args.command == "job":
        fn = getattr(jobs, args.name)
        kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters else {}
        fn(spark, args.base, **kwargs).write.mode("overwrite").parquet(args.out)
    else:
        source = streams.StreamSource(path=args.path, file_pattern=args.pattern, kafka_servers=args.kafka,
                                      available_now=args.catch_up)
        if args.which == "all":
            job = live.start(spark, source, args.out, args.as_of)
        else:
            starter = getattr(streams, f"start_{args.which}_job")
            kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(starter).parameters else {}
            job = starter(spark, source, args.out, **kwargs)
        if args.catch_up:
            job.await_all()
        else:
            job.await_any()
    if owned:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
