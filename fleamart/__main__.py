"""Command-line entry for the jobs with outputs, for use with spark-submit.

    spark-submit --py-files fleamart.zip -m fleamart clean <base> <product> <num>
    python -m fleamart enrich --posts <parquet dir> --out <dir> [--family iPhone14]
    python -m fleamart enrich --jdbc-url <url> --query "SELECT * FROM posts" --out <dir>
    python -m fleamart clean-and-enrich --listings <parquet dir> --out <dir> [--family iPhone14]
    python -m fleamart harvest --tables <folder> --registry <parquet dir>
    python -m fleamart harvest --tables <folder> --jdbc-url <url> --registry <table> [--database-ids]
    python -m fleamart extract-posts --tables <folder> --posts <dir> --rejects <dir> [--resume]
    python -m fleamart extract-posts --tables <folder> --jdbc-url <url> --posts <table> --rejects <table>
    python -m fleamart merge --tables <folder> --current <dir> --out <dir>
    python -m fleamart stream {posts,harvest,clean,hourly,alerts} --source <dir> --state <dir> [--tables <folder>]

A stream run processes everything that arrived in ``--source`` since the last run
recorded in ``--state`` (checkpoint and maintained table) and stops, so it can be
scheduled repeatedly; ``--tables`` holds the static tables (registry, search terms).

JDBC credentials are read from the environment variables named by
``--jdbc-user-env`` and ``--jdbc-password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from fleamart.functions import catalogue
from fleamart.plans import jobs
from fleamart.sources import jdbc
from fleamart.sources.tables import read_table


def _add_jdbc_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-driver")
    parser.add_argument("--jdbc-user-env", default="FLEAMART_JDBC_USER")
    parser.add_argument("--jdbc-password-env", default="FLEAMART_JDBC_PASSWORD")


def _target(args, name: str, assigns_ids: bool = False) -> jobs.Target:
    """The database table called ``name`` if a JDBC URL is given, else the Parquet folder."""
    if args.jdbc_url:
        return jdbc.JdbcTable(args.jdbc_url, name, _jdbc_properties(args), assigns_ids=assigns_ids)
    return name


def _jdbc_properties(args) -> dict[str, str]:
    props = {}
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    for key, env in (("user", args.jdbc_user_env), ("password", args.jdbc_password_env)):
        if env and os.environ.get(env):
            props[key] = os.environ[env]
    return props


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleamart")
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="market export CSVs -> one cleaned export CSV")
    clean.add_argument("base")
    clean.add_argument("product")
    clean.add_argument("num")
    clean.add_argument("--single-file", action="store_true")

    enrich = sub.add_parser("enrich", help="posts -> enriched rows partitioned by model")
    enrich.add_argument("--posts")
    enrich.add_argument("--query", default="SELECT * FROM posts")
    enrich.add_argument("--split-by", default="id", help="integer column of the query's result to read it in parallel by")
    _add_jdbc_options(enrich)
    enrich.add_argument("--out", required=True)
    enrich.add_argument("--family", default=catalogue.DEFAULT_FAMILY)

    both = sub.add_parser("clean-and-enrich", help="raw listings -> enriched rows partitioned by model, with row counts")
    both.add_argument("--listings", required=True)
    both.add_argument("--out", required=True)
    both.add_argument("--family", default=catalogue.DEFAULT_FAMILY)

    harvest = sub.add_parser("harvest", help="stored search pages -> registry rows appended")
    harvest.add_argument("--tables", required=True)
    harvest.add_argument("--registry", required=True)
    harvest.add_argument("--database-ids", action="store_true", help="the database assigns the ids of new registry rows")
    _add_jdbc_options(harvest)

    extract = sub.add_parser("extract-posts", help="registry + stored pages -> posts and rejects appended")
    extract.add_argument("--tables", required=True)
    extract.add_argument("--posts", required=True)
    extract.add_argument("--rejects", required=True)
    extract.add_argument("--resume", action="store_true", help="only registry rows without a post")
    _add_jdbc_options(extract)

    merge = sub.add_parser("merge", help="merge the latest parsable page of every listing into a listing table")
    merge.add_argument("--tables", required=True)
    merge.add_argument("--current")
    merge.add_argument("--out", required=True)

    stream = sub.add_parser("stream", help="run a streaming job until it has caught up with its source")
    stream.add_argument("job", choices=["posts", "harvest", "clean", "hourly", "alerts"])
    stream.add_argument("--source", required=True, help="folder the page or export files arrive in")
    stream.add_argument("--state", required=True, help="folder for the checkpoint and the maintained table")
    stream.add_argument("--tables", help="folder with url_registry / search_terms")
    stream.add_argument("--lateness", help="alerts: ignore pages that arrive later than this, such as '60 days', and drop their state")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleamart-{args.command}").getOrCreate()

    if args.command == "clean":
        report = jobs.run_clean_listings(spark, args.base, args.product, args.num, single_file=args.single_file)
        print(f"raw_rows={report.raw_rows} filtered_rows={report.filtered_rows} path={report.path}")
    elif args.command == "enrich":
        if args.jdbc_url:
            source = jdbc.JdbcTable(args.jdbc_url, "", _jdbc_properties(args))
            posts = jdbc.read_query_partitioned(spark, source, args.query, args.split_by, spark.sparkContext.defaultParallelism)
        else:
            posts = spark.read.parquet(args.posts)
        print(f"enriched_rows={jobs.run_enrich_listings(posts, args.out, args.family)}")
    elif args.command == "clean-and-enrich":
        report = jobs.run_clean_and_enrich(spark.read.parquet(args.listings), args.out, args.family)
        print(
            f"union_rows={report.union_rows} filtered_rows={report.filtered_rows} "
            f"deduplicated_rows={report.deduplicated_rows} classified_rows={report.classified_rows}"
        )
    elif args.command == "harvest":
        counts = jobs.run_harvest_urls(
            spark,
            read_table(spark, args.tables, "search_terms"),
            read_table(spark, args.tables, "stored_pages"),
            _target(args, args.registry, args.database_ids),
        )
        for keyword, min_price, rows in counts:
            print(f"{keyword}\t{min_price}\t{rows}")
    elif args.command == "extract-posts":
        run = jobs.run_resume_post_extraction if args.resume else jobs.run_extract_posts
        report = run(
            spark,
            read_table(spark, args.tables, "url_registry"),
            read_table(spark, args.tables, "stored_pages"),
            _target(args, args.posts),
            _target(args, args.rejects),
        )
        print(f"posts={report.posts} rejects={report.rejects}")
    elif args.command == "merge":
        merged = jobs.run_merge_latest_posts(
            spark,
            read_table(spark, args.tables, "url_registry"),
            read_table(spark, args.tables, "stored_pages"),
            args.current,
            args.out,
        )
        print(f"listings={merged.count()}")
    elif args.command == "stream":
        from fleamart.streaming import jobs as streaming
        from fleamart.streaming import versions

        paths = streaming.StreamPaths.under(args.state)
        table = "raw_listings" if args.job == "clean" else "stored_pages"
        source = streaming.read_stream(spark, args.source, table)
        if args.job == "posts":
            streaming.run_extract_posts(source, paths)
            posts, rejects = streaming.publish_posts(spark, paths, read_table(spark, args.tables, "url_registry"))
            print(f"posts={posts.count()} rejects={rejects.count()}")
            print(f"posts_path={versions.current(spark, paths.posts)} rejects_path={versions.current(spark, paths.rejects)}")
        elif args.job == "harvest":
            streaming.run_harvest_urls(source, read_table(spark, args.tables, "search_terms"), paths)
            print(f"sightings={streaming.harvested_urls(spark, paths).count()}")
        elif args.job == "clean":
            streaming.run_clean_listings(source, paths)
            print(f"listings={streaming.clean_table(spark, paths).count()}")
        elif args.job == "alerts":
            from fleamart.streaming import price_alerts

            price_alerts.run_price_alerts(source, paths, lateness=args.lateness)
            print(f"alerts={price_alerts.price_alerts(spark, paths).count()}")
        else:
            streaming.run_hourly_fetch_counts(source, paths)
            print(f"hours={streaming.hourly_fetch_counts(spark, paths).count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
