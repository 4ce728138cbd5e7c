"""The command line: one subcommand per job, for a scheduler to call. `python -m tapehouse --help` lists them."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapehouse import schemas
from tapehouse.catalog import QUERIES, TABLES
from tapehouse.errors import InvalidInput, TapehouseError
from tapehouse.functions.sentiment import sentiment_score
from tapehouse.ingest.loads import load_and_report, start_load
from tapehouse.ingest.quarantine import load_history_leniently
from tapehouse.learning.text import label_articles
from tapehouse.models import repairs
from tapehouse.models.facts import append_new_bars_per_symbol
from tapehouse.plans import feed_flows, nightly
from tapehouse.plans.model_run import MODEL_NAMES, build_model_report, run_models
from tapehouse.plans.sql_access import run_sql
from tapehouse.plans.warehouse_run import run_warehouse
from tapehouse.quality.integrity import run_integrity_checks
from tapehouse.session import build_session
from tapehouse.sinks.table import TARGET_FILE_BYTES
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import FEEDS, HISTORY, NEWS, OVERVIEWS, QUOTES
from tapehouse.sources.landing import Landing, read_saved_responses
from tapehouse.sources.tables import stream_table
from tapehouse.streaming import quotes, signals, tables

MAX_DISPLAY_ROWS = 50

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}

FLOWS = {
    HISTORY.name: feed_flows.carry_history,
    QUOTES.name: feed_flows.carry_quotes,
    OVERVIEWS.name: feed_flows.carry_overviews,
    NEWS.name: feed_flows.carry_news,
}

# Each streamed table, with the function that starts its job and the tables that the job follows.
STREAMS = {
    tables.FACT_STOCKS_LIVE.name: (tables.start_fact_upsert, [schemas.INCOMING_BARS]),
    schemas.DIM_NEWS.name: (tables.start_dim_news, [schemas.NEWS_DATA]),
    quotes.INTRADAY_BARS.name: (quotes.start_intraday_bars, [schemas.QUOTE_PAYLOADS]),
    quotes.QUOTE_BOARD.name: (quotes.start_quote_board, [schemas.DAILY_QUOTES]),
    signals.WEEKLY_SENTIMENT.name: (
        signals.start_weekly_sentiment,
        [schemas.NEWS_DATA],
    ),
    signals.MOVE_ALERTS.name: (
        signals.start_move_alerts,
        [schemas.DAILY_QUOTES, schemas.NEWS_DATA],
    ),
}


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from an export's staging tables and tickers; with --landing, also land its payloads."""
    export = Export(spark, args.export)
    export.attach_to(
        Warehouse(spark, args.warehouse),
        *schemas.STAGING_TABLES,
        schemas.TICKER_UNIVERSE,
    )
    if args.landing:
        export.deliver_to(Landing(spark, args.landing), *FEEDS)


def land(spark: SparkSession, args: Namespace) -> None:
    """Put a folder of saved API answers into the landing area."""
    feed = FEED_BY_NAME[args.feed]
    Landing(spark, args.landing).deliver(
        feed, read_saved_responses(spark, feed, args.answers)
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed payloads to the staging tables, each load all or nothing."""
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    feeds = [FEED_BY_NAME[name] for name in args.feeds]
    if args.every is None:
        _write_or_show(load_and_report(landing, warehouse, *feeds))
        return
    for feed in feeds:
        start_load(landing, warehouse, feed, args.every)
    spark.streams.awaitAnyTermination()


def load_leniently(spark: SparkSession, args: Namespace) -> None:
    """Append the good bars of newly landed history, and quarantine only the faulty records."""
    load_history_leniently(
        Landing(spark, args.landing), Warehouse(spark, args.warehouse)
    )


def carry(spark: SparkSession, args: Namespace) -> None:
    """Load one feed and bring the core table that it fills up to date."""
    FLOWS[args.feed](Landing(spark, args.landing), Warehouse(spark, args.warehouse))


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the models from the staging tables and report what each holds."""
    warehouse = Warehouse(spark, args.warehouse)
    run_models(warehouse, args.select, full_refresh=args.full_refresh)
    _write_or_show(build_model_report(warehouse, args.select))


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the four loads and then all models. After a failure, repeat it with the same --run-id."""
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        run_warehouse(landing, warehouse, args.run_id, full_refresh=args.full_refresh)
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Test the stored fact table and dimensions. The exit status is 1 if any check fails."""
    results = run_integrity_checks(
        *map(Warehouse(spark, args.warehouse).read, schemas.CORE_TABLES)
    ).collect()
    for name, checked_rows, failed_rows, passed in results:
        print(
            f"{'pass' if passed else 'FAIL'}  {name}: {failed_rows} of {checked_rows} rows"
        )
    return 0 if all(result.passed for result in results) else 1


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly refreshes that a backlog of delivered bars calls for, and show the run log."""
    _write_or_show(
        nightly.catch_up(
            Warehouse(spark, args.warehouse), _read_incoming_bars(spark, args)
        ).orderBy("night")
    )


def add_late(spark: SparkSession, args: Namespace) -> None:
    """Add the delivered bars that are newer than their own ticker's last stored day."""
    append_new_bars_per_symbol(
        Warehouse(spark, args.warehouse), _read_incoming_bars(spark, args)
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge new, late and restated bars into the fact table."""
    repairs.merge_deliveries(
        Warehouse(spark, args.warehouse), _read_incoming_bars(spark, args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a window of the fact table's days from staging."""
    repairs.backfill(Warehouse(spark, args.warehouse), args.first, args.last)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Reduce the fact table to one row per stock_id."""
    repairs.remove_duplicates(Warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Join a table's small files, and list the folders that it no longer uses. Nothing is deleted."""
    table = Warehouse(spark, args.warehouse).table(TABLES[args.table])
    table.compact(args.target_mb * 2**20)
    for path in table.unused_folders():
        print(path)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current as its input arrives."""
    start, inputs = STREAMS[args.table]
    rows = [stream_table(spark, args.source or args.warehouse, spec) for spec in inputs]
    start(*rows, Warehouse(spark, args.warehouse), args.every).awaitTermination()


def label_news(spark: SparkSession, args: Namespace) -> None:
    """Suggest a sentiment for the articles of dim_news that lack a valid one, with the warehouse's saved model."""
    warehouse = Warehouse(spark, args.warehouse)
    unlabelled = warehouse.read(schemas.DIM_NEWS).filter(sentiment_score().isNull())
    _write_or_show(
        label_articles(warehouse, unlabelled).select(
            "news_id", "title", "predicted_label"
        ),
        args.output,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query. `queries` lists them."""
    function = QUERIES[args.name]
    _write_or_show(
        function(
            spark,
            args.folder,
            **dict(_parse_parameter(function, text) for text in args.set),
        ),
        args.output,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over the warehouse's tables and staging views."""
    _write_or_show(
        run_sql(Warehouse(spark, args.warehouse), args.statement), args.output
    )


def _read_incoming_bars(spark: SparkSession, args: Namespace) -> DataFrame:
    rows = spark.read.parquet(args.deliveries)
    schemas.require_columns(schemas.INCOMING_BARS, rows.columns)
    return rows.to(schemas.INCOMING_BARS.schema)


def _parse_parameter(
    function: Callable[..., DataFrame], assignment: str
) -> tuple[str, object]:
    """Read NAME=VALUE, giving the value the type of the parameter's default."""
    name, _, text = assignment.partition("=")
    defaults = {
        known.name: known.default
        for known in list(inspect.signature(function).parameters.values())[2:]
    }
    if name not in defaults:
        raise InvalidInput(
            f"{function.__name__} has no parameter {name}; it takes {', '.join(defaults) or 'none'}"
        )
    kind = str if defaults[name] is None else type(defaults[name])
    return name, kind.fromisoformat(text) if issubclass(kind, date) else kind(text)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tapehouse", description="An equity-market warehouse on Spark."
    )
    parser.add_argument(
        "--master",
        help="where Spark runs, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "landing": "the folder in which API answers land",
        "warehouse": "the folder that holds the warehouse's tables",
        "export": "a folder with one <table>.parquet per table",
        "deliveries": "Parquet data of bars with arrival_id and received_at",
        "answers": "a folder of <payload id>.json files; for overviews, <run id>/<payload id>.json",
    }

    def command(
        job: Callable[[SparkSession, Namespace], int | None], *needed: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name in needed:
            options.add_argument(f"--{name}", required=True, help=folders[name])
        return options

    command(adopt, "export", "warehouse").add_argument(
        "--landing", help=folders["landing"]
    )
    command(land, "answers", "landing").add_argument("feed", choices=FEED_BY_NAME)
    loading = command(load, "landing", "warehouse")
    loading.add_argument(
        "--feeds", nargs="+", choices=FEED_BY_NAME, default=list(FEED_BY_NAME)
    )
    command(load_leniently, "landing", "warehouse")
    command(carry, "landing", "warehouse").add_argument("feed", choices=FLOWS)
    building = command(build, "warehouse")
    building.add_argument(
        "--select", nargs="+", choices=MODEL_NAMES, default=MODEL_NAMES, metavar="MODEL"
    )
    running = command(run, "landing", "warehouse")
    running.add_argument(
        "--run-id", required=True, help="names this run, for instance by its date"
    )
    command(check, "warehouse")
    for job in (catch_up, add_late, upsert):
        command(job, "deliveries", "warehouse")
    backfilling = command(backfill, "warehouse")
    for end in ("--first", "--last"):
        backfilling.add_argument(
            end,
            required=True,
            type=date.fromisoformat,
            help="a day, YYYY-MM-DD, included",
        )
    command(deduplicate, "warehouse")
    compacting = command(compact, "warehouse")
    compacting.add_argument("table", choices=TABLES, metavar="TABLE")
    compacting.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the file size to aim at",
    )
    streaming = command(stream, "warehouse")
    streaming.add_argument(
        "--source",
        help="an export or landing area to follow instead of the staging tables",
    )
    streaming.add_argument("table", choices=STREAMS)
    labelling = command(label_news, "warehouse")
    querying = command(query)
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument(
        "folder",
        help="an export; for reports and analytics also a warehouse or landing area",
    )
    querying.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="the query's parameters",
    )
    asking = command(sql, "warehouse")
    asking.add_argument("statement")
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        job=None
    )

    for options in (loading, streaming):
        options.add_argument(
            "--every",
            help='keep running, with a batch at this interval, such as "1 minute"',
        )
    for options in (building, running):
        options.add_argument(
            "--full-refresh",
            action="store_true",
            help="rebuild the fact table from all of staging",
        )
    for options in (labelling, querying, asking):
        options.add_argument(
            "--output",
            help="write all rows as Parquet to this new folder instead of showing some",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, function in QUERIES.items():
            print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapehouse").setLevel(logging.INFO)
    try:
        return (
            args.job(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
            or 0
        )
    except TapehouseError as error:
        print(error, file=sys.stderr)
        return 2
