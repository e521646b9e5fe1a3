"""Command line: run one query or one whole job and write its result as Parquet.

    python -m starforge query dim_users --data /data/music --out /out/users
    python -m starforge listening-star --songs /raw/song_data --logs /raw/log_data --out /out/star
    python -m starforge lake --songs /raw/song_data --logs /raw/log_data --out /out/lake
    python -m starforge warehouse --songs /stage/songs --logs /stage/events --out /out/wh
    python -m starforge serving --data /data/events --out /out/serving
    python -m starforge arrivals --data /data/arrivals --out /out/arrivals
    python -m starforge serving-files --events /raw/event_data --out /out/serving
    python -m starforge arrivals-files --extracts /raw/sas --census /raw/cities.csv --labels /raw/labels --out /out/arrivals

On a cluster, ship the package and submit the same module:
``spark-submit --py-files starforge.zip starforge/__main__.py query dim_users ...``.

Queries are looked up by name in the listening, serving and arrivals query
modules; each reads ``<data>/<table>.parquet``.
"""

from __future__ import annotations

import argparse
import sys

from starforge.session import build_session

QUERY_MODULES = ("starforge.plans.listening.queries", "starforge.plans.serving.queries",
                 "starforge.plans.arrivals.queries")


def find_query(name: str):
    import importlib

    for module_name in QUERY_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starforge")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query over the tables in --data")
    q.add_argument("name")
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True)
    for job in ("listening-star", "lake", "warehouse"):
        j = sub.add_parser(job, help=f"the {job} job over raw JSON")
        j.add_argument("--songs", required=True)
        j.add_argument("--logs", required=True)
        j.add_argument("--out", required=True)
    for job in ("serving", "arrivals"):
        j = sub.add_parser(job, help=f"the {job} whole job over the tables in --data")
        j.add_argument("--data", required=True)
        j.add_argument("--out", required=True)
    for job, inputs in (("serving-files", ["events"]), ("arrivals-files", ["extracts", "census", "labels"])):
        j = sub.add_parser(job, help=f"the {job.removesuffix('-files')} whole job over raw files")
        for name in (*inputs, "out"):
            j.add_argument(f"--{name}", required=True)
    args = parser.parse_args(argv)

    spark = build_session(f"starforge-{args.command}")
    from starforge.plans.listening import jobs

    if args.command == "query":
        result = find_query(args.name)(spark, args.data)
    elif args.command == "listening-star":
        result = jobs.listening_star_build(spark, args.songs, args.logs, f"{args.out}/tables")
    elif args.command == "lake":
        result = jobs.lake_star_write(spark, args.songs, args.logs, f"{args.out}/tables")
    elif args.command == "warehouse":
        result = jobs.warehouse_star_load(spark, args.songs, args.logs, f"{args.out}/tables")
    elif args.command == "serving":
        from starforge.plans.serving.queries import serving_tables_build
        result = serving_tables_build(spark, args.data)
    elif args.command == "serving-files":
        from starforge.plans.serving.jobs import serving_load_from_files
        result = serving_load_from_files(spark, args.events, f"{args.out}/tables")
    elif args.command == "arrivals-files":
        from starforge.plans.arrivals.jobs import arrivals_load_from_files
        result = arrivals_load_from_files(spark, args.extracts, args.census, args.labels, f"{args.out}/tables")
    else:
        from starforge.plans.arrivals.queries import arrivals_star_load
        result = arrivals_star_load(spark, args.data)
    result.write.mode("errorifexists").parquet(f"{args.out}/result")


if __name__ == "__main__":
    main(sys.argv[1:])
