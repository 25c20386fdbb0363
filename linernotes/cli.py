"""Command-line interface: run ``python -m linernotes COMMAND``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from linernotes.analytics.texts import search_reviews
from linernotes.errors import LinerNotesError
from linernotes.functions.keys import archive_key
from linernotes.learning.semantics import GENRE_AGREEMENT, publish_related_reviews
from linernotes.operators.lookups import complete_reviews, find_rows, flat_reviews
from linernotes.operators.profiles import describe_warehouse
from linernotes.operators.records import explode_rule_violations
from linernotes.operators.spot_checks import lookup_body
from linernotes.operators.views import register_views, run_sql
from linernotes.plans import (
    archiving,
    cataloguing,
    checks,
    collect,
    export,
    load,
    maintenance,
    summaries,
    withdrawal,
)
from linernotes.plans.crawl import crawl_to_warehouse
from linernotes.plans.flattening import (
    get_flat_view_changes,
    refresh_flat_views,
    read_flat_views,
)
from linernotes.queries import (
    crawl,
    loading,
    models,
    pages,
    reports,
    streams,
    warehouse,
)
from linernotes.schemas import (
    LISTING_PAGES,
    PAGE_MANIFESTS,
    REVIEW_PAGES,
    SPOT_CHECKS,
    Tables,
)
from linernotes.session import build_session
from linernotes.site_profile import DEFAULT_PROFILE, SiteProfile
from linernotes.sources.archive import archived_keys, read_archives
from linernotes.sources.files import Location
from linernotes.sources.manifests import read_manifests
from linernotes.sources.tables import read_parquet
from linernotes.sources.versions import Version
from linernotes.sources.warehouse import open_warehouse
from linernotes.streaming import crawl as crawl_streams
from linernotes.streaming import pages as page_streams
from linernotes.streaming.backlog import read_fetch_backlog, run_backlog
from linernotes.streaming.batches import read_stream
from linernotes.streaming.markup import markup_shares, start_markup_watch
from linernotes.streaming.warehouse import start_warehouse_upsert, upserted_releases

Arguments = argparse.Namespace
CommandResult = DataFrame | checks.Verdict | None

OPTIONS = {
    "--listings": {
        "required": True,
        "help": "Parquet with page, page_scrape_ts_utc and html",
    },
    "--fetches": {
        "required": True,
        "help": "Parquet with url, review_scrape_ts_utc and html",
    },
    "--manifests": {"required": True, "help": "folder of JSON manifests"},
    "--manifest-table": {
        "required": True,
        "help": "Parquet with page, page_scrape_ts_utc and urls",
    },
    "--archive": {
        "required": True,
        "help": "folder of *.json.gz pages, or one such file",
    },
    "--warehouse": {
        "required": True,
        "help": "published warehouse, or folder of <table>.parquet",
    },
    "--flat": {
        "required": True,
        "help": "folder that the command 'flatten' has written",
    },
    "--checks": {"required": True, "help": "Parquet with url, paragraphs and snippets"},
    "--data": {
        "required": True,
        "help": "folder of <table>.parquet, or a published warehouse",
    },
    "--out": {"required": True, "help": "output folder"},
    "--namespace": {
        "required": True,
        "help": "the catalog's database to publish in, created if need be",
    },
    "--urls": {
        "required": True,
        "help": "text file, or folder of them, with one review path per line",
    },
    "--start": {"type": int, "default": 1, "help": "first listing page (default: 1)"},
    "--end": {
        "type": int,
        "help": "last listing page (default: where the listing ends)",
    },
    "--append": {
        "action": "store_true",
        "help": "add to the output instead of replacing it",
    },
    "--new-only": {
        "action": "store_true",
        "help": "skip reviews that are archived already",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--tested": {
        "action": "store_true",
        "help": "publish only if the loaded rows pass all data tests",
    },
    "--last": {
        "type": int,
        "metavar": "RUNS",
        "help": "test only what this many of the latest runs touched",
    },
    "--max-attempts": {
        "type": int,
        "default": 50,
        "help": "give a review up after this many failures (default: 50)",
    },
    "--every": {
        "help": "keep running, with a batch every so often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of this many files",
    },
    "name": {"help": "a query name, as listed by the command 'queries'"},
    "text": {"help": "Spark SQL over the eight tables and both views"},
    "url": {"help": "a review's path"},
    "urls": {"nargs": "+", "help": "paths of reviews"},
    "table": {"help": "one of the eight tables"},
    "keys": {"nargs": "+", "help": "values of the table's first column"},
    "test": {"help": "table.column.kind, such as tombstones.review_url.relationships"},
    "words": {"nargs": "+"},
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by name."""
    return {
        name: function
        for module in (crawl, pages, loading, warehouse, reports, models, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _collect(spark: SparkSession, args: Arguments) -> CommandResult:
    """Parse fetched listing pages into manifests."""
    listings = read_parquet(spark, args.listings, LISTING_PAGES)
    collect.collect_manifests(
        listings,
        args.out,
        start=args.start,
        end=args.end,
        append=args.append,
        strict=args.strict,
        profile=args.profile,
    )


def _plan(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write a fetch plan for the reviews that are listed but not archived."""
    archived = archived_keys(Version.latest(spark, args.archive))
    return collect.plan_review_fetches(
        read_manifests(spark, args.manifests), archived, args.out, profile=args.profile
    )


def _archive(spark: SparkSession, args: Arguments) -> CommandResult:
    """Archive the content of the listed reviews."""
    archiving.archive_reviews(
        read_manifests(spark, args.manifests),
        read_parquet(spark, args.fetches, REVIEW_PAGES),
        args.out,
        append=args.append,
        new_only=args.new_only,
        strict=args.strict,
        profile=args.profile,
    )


def _salvage(spark: SparkSession, args: Arguments) -> CommandResult:
    """Recover the intact records from a corrupt archive."""
    salvaged = archiving.salvage_archive(
        spark, args.archive, args.out, strict=args.strict
    )
    return archiving.build_salvage_report(salvaged).groupBy("status").count()


def _validate(spark: SparkSession, args: Arguments) -> CommandResult:
    """Quarantine the archived pages that cannot be loaded, and show their rule violations."""
    archived = read_archives(spark, args.archive)
    violations = explode_rule_violations(
        load.validate_pages(
            archived, args.out, strict=args.strict, profile=args.profile
        )
    )
    return checks.Verdict(violations.isEmpty(), violations)


def _build(spark: SparkSession, args: Arguments) -> CommandResult:
    """Rebuild a warehouse from an archive and run the data tests."""
    built = load.build_warehouse(
        read_archives(spark, args.archive),
        args.out,
        strict=args.strict,
        profile=args.profile,
    )
    return built.version.read(checks.TEST_RESULTS)


def _append(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append the new reviews from an archive to a warehouse."""
    before = open_warehouse(spark, args.warehouse)
    archived = read_archives(spark, args.archive)
    after = load.append_warehouse(
        archived,
        args.warehouse,
        strict=args.strict,
        tested=args.tested,
        profile=args.profile,
    )
    return summaries.append_summary(before, after)


def _merge(spark: SparkSession, args: Arguments) -> CommandResult:
    """Upsert the reviews from an archive into a warehouse."""
    archived = read_archives(spark, args.archive)
    load.merge_warehouse(
        archived,
        args.warehouse,
        strict=args.strict,
        tested=args.tested,
        profile=args.profile,
    )


def _crawl(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run collect, archive and build, skipping completed stages."""
    listings = read_parquet(spark, args.listings, LISTING_PAGES)
    fetches = read_parquet(spark, args.fetches, REVIEW_PAGES)
    built = crawl_to_warehouse(
        listings, fetches, args.out, strict=args.strict, profile=args.profile
    )
    return built.version.read(checks.TEST_RESULTS)


def _select_tables_to_test(spark: SparkSession, args: Arguments) -> Tables:
    tables = open_warehouse(spark, args.warehouse)
    return (
        tables
        if args.last is None
        else checks.select_recently_affected_rows(tables, args.last)
    )


def _test(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run the data tests on a warehouse."""
    return checks.run_data_tests(_select_tables_to_test(spark, args))


def _failures(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the rows that fail one data test or constraint."""
    return checks.run_one_test(_select_tables_to_test(spark, args), args.test)


def _spot_check(spark: SparkSession, args: Arguments) -> CommandResult:
    """Compare stored review bodies with hand-written expectations."""
    return checks.run_spot_checks(
        open_warehouse(spark, args.warehouse),
        read_parquet(spark, args.checks, SPOT_CHECKS),
    )


def _repair(spark: SparkSession, args: Arguments) -> CommandResult:
    """Publish a repaired copy of a warehouse that passes all data tests."""
    repaired = maintenance.repair_warehouse(
        spark, open_warehouse(spark, args.warehouse), args.out
    )
    return maintenance.repair_summary(repaired)


def _copy(spark: SparkSession, args: Arguments) -> CommandResult:
    """Deduplicate the eight tables and copy them into a warehouse optimized for joins and lookups."""
    maintenance.copy_warehouse(spark, open_warehouse(spark, args.warehouse), args.out)


def _withdraw(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write copies of an archive and a warehouse with all data for the given reviews removed."""
    urls = spark.read.text(args.urls).toDF("url").filter("url != ''")
    return withdrawal.withdrawal_summary(
        withdrawal.withdraw_reviews(urls, args.archive, args.warehouse, args.out)
    )


def _publish(spark: SparkSession, args: Arguments) -> CommandResult:
    """Publish a warehouse's tables and views to the Spark catalog, which stays in sync with later loads."""
    cataloguing.publish_catalog(spark, args.warehouse, args.namespace)
    return spark.sql(f"SHOW TABLES IN {args.namespace}").filter("NOT isTemporary")


def _compact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Compact previous append and merge runs into a single run."""
    maintenance.compact_warehouse(spark, args.warehouse)


def _flatten(spark: SparkSession, args: Arguments) -> CommandResult:
    """Materialize the flat views of a warehouse, or refresh them and show the changed rows."""
    previous_version = Version.latest(spark, args.out)
    return get_flat_view_changes(
        refresh_flat_views(spark, args.warehouse, args.out), previous_version.number
    )


def _describe(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the description and data profile of every column in a warehouse."""
    return describe_warehouse(open_warehouse(spark, args.warehouse))


def _export(spark: SparkSession, args: Arguments) -> CommandResult:
    """Export the tables and views of a warehouse as CSV."""
    return export.summarize_export(
        export.export_dataset(open_warehouse(spark, args.warehouse), args.out)
    )


def _page(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the archived HTML of one review."""
    return read_archives(spark, args.archive).filter(
        archive_key("url") == archive_key(lit(args.url))
    )


def _quarantine(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the quarantined records in an output folder."""
    folders = Version.latest(spark, args.out, must_exist=True).folders("quarantine")
    return spark.read.parquet(*folders) if folders else None


def _retired(spark: SparkSession, args: Arguments) -> CommandResult:
    """List the subfolders of an output that are no longer in use."""
    print(*Version.latest(spark, args.out, must_exist=True).retired_folders(), sep="\n")


def _sql(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run SQL against a warehouse."""
    return run_sql(spark, open_warehouse(spark, args.warehouse), args.text)


def _flat_sql(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run SQL against the materialized flat views."""
    register_views(read_flat_views(spark, args.flat))
    return spark.sql(args.text)


def _lookup(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the stored body of one review."""
    return lookup_body(open_warehouse(spark, args.warehouse)["reviews"], args.url)


def _find(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the rows of a table that match the given keys."""
    return find_rows(open_warehouse(spark, args.warehouse), args.table, args.keys)


def _requested_urls(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.range(1).select(explode(lit(args.urls)).alias("url"))


def _review(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show reviews with their artists, authors, genres and releases."""
    return complete_reviews(
        open_warehouse(spark, args.warehouse), _requested_urls(spark, args)
    )


def _flat_review(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the denormalized rows for the given reviews."""
    return flat_reviews(
        open_warehouse(spark, args.warehouse), _requested_urls(spark, args)
    )


def _search(spark: SparkSession, args: Arguments) -> CommandResult:
    """Find the reviews that best match the search terms."""
    return search_reviews(open_warehouse(spark, args.warehouse)["reviews"], args.words)


def _related(spark: SparkSession, args: Arguments) -> CommandResult:
    """Publish five related reviews for every review, and show how often they share a genre."""
    return publish_related_reviews(
        open_warehouse(spark, args.warehouse), args.out
    ).read(GENRE_AGREEMENT)


def _query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a predefined query."""
    if args.name not in named_queries():
        raise ValueError(f"there is no query {args.name!r}")
    return named_queries()[args.name](spark, args.data)


def _make_fetch_stream_command(
    start_stream: Callable, read_result: Callable
) -> Callable[[SparkSession, Arguments], CommandResult]:
    def command(spark: SparkSession, args: Arguments) -> CommandResult:
        fetches = read_stream(spark, args.fetches, REVIEW_PAGES, args.files_per_batch)
        start_stream(
            fetches, args.out, every=args.every, profile=args.profile
        ).awaitTermination()
        return read_result(spark, args.out)

    command.__doc__ = start_stream.__doc__
    return command


_stream_parse = _make_fetch_stream_command(
    page_streams.start_parsing, page_streams.parsing_outcomes
)
_stream_warehouse = _make_fetch_stream_command(
    start_warehouse_upsert, upserted_releases
)
_stream_markup = _make_fetch_stream_command(start_markup_watch, markup_shares)
_stream_scores = _make_fetch_stream_command(
    page_streams.start_score_watch, page_streams.watched_score_changes
)
_stream_health = _make_fetch_stream_command(
    crawl_streams.start_health_monitor, crawl_streams.hourly_health
)


def _stream_frontier(spark: SparkSession, args: Arguments) -> CommandResult:
    """Enqueue each newly listed review once."""
    manifests = read_stream(
        spark, args.manifest_table, PAGE_MANIFESTS, args.files_per_batch
    )
    reviews = open_warehouse(spark, args.warehouse)["reviews"]
    crawl_streams.start_frontier(
        manifests, reviews, args.out, every=args.every
    ).awaitTermination()
    return crawl_streams.read_fetch_queue(spark, args.out)


def _stream_backlog(spark: SparkSession, args: Arguments) -> CommandResult:
    """Maintain the backlog of listed reviews that still need to be fetched."""
    manifests = read_stream(
        spark, args.manifest_table, PAGE_MANIFESTS, args.files_per_batch
    )
    fetches = read_stream(spark, args.fetches, REVIEW_PAGES, args.files_per_batch)
    run_backlog(manifests, fetches, args.out, every=args.every, profile=args.profile)
    return read_fetch_backlog(spark, args.out, args.max_attempts, args.profile).filter(
        "status IN ('new', 'retry')"
    )


def _stream_sessions(spark: SparkSession, args: Arguments) -> CommandResult:
    """Group incoming fetches into crawl sessions."""
    listings = read_stream(spark, args.listings, LISTING_PAGES, args.files_per_batch)
    fetches = read_stream(spark, args.fetches, REVIEW_PAGES, args.files_per_batch)
    crawl_streams.start_session_tracker(
        listings, fetches, args.out, every=args.every
    ).awaitTermination()
    return crawl_streams.read_crawl_sessions(spark, args.out)


def _stream_waits(spark: SparkSession, args: Arguments) -> CommandResult:
    """Track the latency between a review being listed and being fetched."""
    manifests = read_stream(
        spark, args.manifest_table, PAGE_MANIFESTS, args.files_per_batch
    )
    fetches = read_stream(spark, args.fetches, REVIEW_PAGES, args.files_per_batch)
    crawl_streams.start_wait_tracker(
        manifests, fetches, args.out, every=args.every
    ).awaitTermination()
    return crawl_streams.read_fetch_waits(spark, args.out)


COMMANDS = {
    "collect": (_collect, "--listings --out --start --end --append --strict"),
    "plan": (_plan, "--manifests --archive --out"),
    "archive": (_archive, "--manifests --fetches --out --append --new-only --strict"),
    "salvage": (_salvage, "--archive --out --strict"),
    "validate": (_validate, "--archive --out --strict"),
    "build": (_build, "--archive --out --strict"),
    "append": (_append, "--archive --warehouse --strict --tested"),
    "merge": (_merge, "--archive --warehouse --strict --tested"),
    "crawl": (_crawl, "--listings --fetches --out --strict"),
    "test": (_test, "--warehouse --last"),
    "failures": (_failures, "--warehouse --last test"),
    "spot-check": (_spot_check, "--warehouse --checks"),
    "repair": (_repair, "--warehouse --out"),
    "copy": (_copy, "--warehouse --out"),
    "withdraw": (_withdraw, "--urls --archive --warehouse --out"),
    "publish": (_publish, "--warehouse --namespace"),
    "compact": (_compact, "--warehouse"),
    "flatten": (_flatten, "--warehouse --out"),
    "describe": (_describe, "--warehouse"),
    "export": (_export, "--warehouse --out"),
    "page": (_page, "--archive url"),
    "quarantine": (_quarantine, "--out"),
    "retired": (_retired, "--out"),
    "sql": (_sql, "--warehouse text"),
    "flat-sql": (_flat_sql, "--flat text"),
    "lookup": (_lookup, "--warehouse url"),
    "find": (_find, "--warehouse table keys"),
    "review": (_review, "--warehouse urls"),
    "flat-review": (_flat_review, "--warehouse urls"),
    "search": (_search, "--warehouse words"),
    "related": (_related, "--warehouse --out"),
    "query": (_query, "--data name"),
    "stream-parse": (_stream_parse, "--fetches --out --every --files-per-batch"),
    "stream-warehouse": (
        _stream_warehouse,
        "--fetches --out --every --files-per-batch",
    ),
    "stream-scores": (_stream_scores, "--fetches --out --every --files-per-batch"),
    "stream-health": (_stream_health, "--fetches --out --every --files-per-batch"),
    "stream-markup": (_stream_markup, "--fetches --out --every --files-per-batch"),
    "stream-frontier": (
        _stream_frontier,
        "--manifest-table --warehouse --out --every --files-per-batch",
    ),
    "stream-backlog": (
        _stream_backlog,
        "--manifest-table --fetches --out --max-attempts --every --files-per-batch",
    ),
    "stream-sessions": (
        _stream_sessions,
        "--listings --fetches --out --every --files-per-batch",
    ),
    "stream-waits": (
        _stream_waits,
        "--manifest-table --fetches --out --every --files-per-batch",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--site", help="JSON file with the site settings that differ from the defaults"
    )
    common.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        help="number of result rows to show (default: 50)",
    )
    parser = argparse.ArgumentParser(
        prog="linernotes", description="Build, check and query a review warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=handler.__doc__.splitlines()[0].replace("``", ""),
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 for a failed check, 2 for a job error."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linernotes").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.profile = (
            SiteProfile.from_json(Location(spark, args.site).read_text())
            if args.site
            else DEFAULT_PROFILE
        )
        result = args.run(spark, args)
    except (LinerNotesError, FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2

    passed, result_df = result if isinstance(result, checks.Verdict) else (True, result)
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)
    return 0 if passed else 1
