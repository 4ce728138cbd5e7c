"""Tests that streaming jobs match their batch results despite out-of-order input, crashes and restarts."""

from __future__ import annotations

import pytest

from tapehouse.ingest.loads import load_feeds, load_log, start_load
from tapehouse.models.dimensions import rebuild_dim_news
from tapehouse.operators.merge import upsert
from tapehouse.schemas import (
    DAILY_QUOTES,
    DIM_NEWS,
    HISTORICAL_DATA,
    INCOMING_BARS,
    NEWS_DATA,
    QUOTE_PAYLOADS,
)
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import HISTORY, OVERVIEWS
from tapehouse.sources.tables import stream_table
from tapehouse.streaming import quotes, signals, tables
from tests.messy_export import generate_messy_tables
from tests.samples import (
    make_api_bar,
    make_api_history,
    make_api_overview,
    make_api_quote,
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_article,
)
from tests.support import (
    append_stream_file,
    assert_same_rows,
    crash_at,
    create_df,
    run_sql_definition,
    to_sorted_tuples,
)

JOBS = {
    "stream_fact_upsert": (
        tables.start_fact_upsert,
        [INCOMING_BARS],
        tables.FACT_STOCKS_LIVE,
    ),
    "stream_dim_news": (tables.start_dim_news, [NEWS_DATA], DIM_NEWS),
    "stream_intraday_bars": (
        quotes.start_intraday_bars,
        [QUOTE_PAYLOADS],
        quotes.INTRADAY_BARS,
    ),
    "stream_latest_quotes": (
        quotes.start_quote_board,
        [DAILY_QUOTES],
        quotes.QUOTE_BOARD,
    ),
    "stream_weekly_sentiment": (
        signals.start_weekly_sentiment,
        [NEWS_DATA],
        signals.WEEKLY_SENTIMENT,
    ),
    "stream_big_moves_with_news": (
        signals.start_move_alerts,
        [DAILY_QUOTES, NEWS_DATA],
        signals.MOVE_ALERTS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_result_across_restarts(
    spark, warehouse, messy_export, tmp_path, name
):
    start_job, input_specs, output_spec = JOBS[name]
    rows_by_table = generate_messy_tables()
    source_dir = tmp_path / "source"

    def run_stream() -> None:
        start_job(
            *map(Export(spark, source_dir).stream, input_specs), warehouse
        ).awaitTermination()

    def write_input_batch(batch_index: int) -> None:
        for spec in input_specs:
            append_stream_file(
                source_dir, spec, rows_by_table[spec.name][batch_index::3]
            )

    write_input_batch(0)
    run_stream()
    write_input_batch(1)
    with crash_at(output_spec.name):
        run_stream()
    write_input_batch(2)
    run_stream()

    expected = run_sql_definition(name, messy_export)
    assert_same_rows(
        warehouse.read(output_spec).select(*expected.column_names), expected
    )
    last_commit = warehouse.table(output_spec).head
    run_stream()
    assert warehouse.table(output_spec).head == last_commit


TICKERS = [f"T{i}" for i in range(60)]
HALF_HOUR_TIMESTAMPS = [1_741_000_000 + 1_800 * i for i in range(5)]

# For each job: the initial input rows, a late-arriving row, and the number of output rows it affects.
INCREMENTAL_ROW_CASES = {
    "stream_fact_upsert": (
        [
            make_incoming_bar(0, 1, make_bar(symbol, day_number))
            for symbol in TICKERS
            for day_number in range(5)
        ],
        make_incoming_bar(1, 1, make_bar("T0", 2, 11.0)),
        1,
    ),
    "stream_dim_news": (
        [make_article(symbol, url, 1) for symbol in TICKERS for url in "abcde"],
        make_article("T0", "a", 2),
        1,
    ),
    "stream_intraday_bars": (
        [
            make_payload(
                timestamp,
                [make_api_quote(symbol, timestamp=timestamp) for symbol in TICKERS],
            )
            for timestamp in HALF_HOUR_TIMESTAMPS
        ],
        make_payload(
            1, [make_api_quote("T0", timestamp=HALF_HOUR_TIMESTAMPS[1], price=11)]
        ),
        1,
    ),
    "stream_latest_quotes": (
        [{"symbol": symbol, "timestamp": day(1), "price": 1.0} for symbol in TICKERS],
        {"symbol": "T0", "timestamp": day(2), "price": 2.0},
        1,
    ),
    "stream_weekly_sentiment": (
        [
            make_article(symbol, str(day_number), day_number)
            for symbol in TICKERS
            for day_number in range(1, 50, 4)
        ],
        make_article("T0", "late", 28),
        7,
    ),
}


@pytest.mark.parametrize("name", INCREMENTAL_ROW_CASES)
def test_late_row_recomputes_only_affected_rows_and_rewrites_few_files(
    spark, warehouse, tmp_path, monkeypatch, name
):
    (start_job, [input_spec], output_spec), (initial_rows, late_row, affected_count) = (
        JOBS[name],
        INCREMENTAL_ROW_CASES[name],
    )

    def process_batch(rows: list[dict]):
        append_stream_file(tmp_path, input_spec, rows)
        start_job(
            Export(spark, tmp_path).stream(input_spec), warehouse
        ).awaitTermination()
        return warehouse.read(output_spec)

    def checked_upsert(table, changes_df, *args):
        assert changes_df.count() == affected_count
        return upsert(table, changes_df, *args)

    before_df = process_batch(initial_rows)
    for module in (quotes, signals):
        monkeypatch.setattr(module, "upsert", checked_upsert)
    after_df = process_batch([late_row])
    assert after_df.exceptAll(before_df).count() == affected_count
    assert (
        0
        < len(set(before_df.inputFiles()) - set(after_df.inputFiles()))
        <= len(before_df.inputFiles()) / 5
    )


def test_news_stream_updates_rebuilt_dimension_incrementally(
    spark, warehouse, tmp_path
):
    initial_rows, late_row, _ = INCREMENTAL_ROW_CASES["stream_dim_news"]
    warehouse.table(NEWS_DATA).append(create_df(spark, NEWS_DATA, initial_rows))
    rebuild_dim_news(warehouse)
    append_stream_file(tmp_path, NEWS_DATA, [late_row])
    tables.start_dim_news(
        Export(spark, tmp_path).stream(NEWS_DATA), warehouse
    ).awaitTermination()
    table = warehouse.table(DIM_NEWS)
    assert to_sorted_tuples(table.read().groupBy("date").count()) == [
        (day(1), 299),
        (day(2), 1),
    ]
    assert table.read_added(table.head).count() < 30


def test_staging_table_stream_reads_each_committed_row_exactly_once(
    spark, warehouse, tmp_path
):
    news_table = warehouse.table(NEWS_DATA)
    seen_urls = []

    def run_stream() -> None:
        writer = stream_table(spark, warehouse.root, NEWS_DATA).writeStream.trigger(
            availableNow=True
        )
        batch_writer = writer.foreachBatch(
            lambda batch_df, _: seen_urls.extend(row.url for row in batch_df.collect())
        )
        batch_writer.start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()

    news_table.append(create_df(spark, NEWS_DATA, [make_article("AAA", "first", 1)]))
    run_stream()
    append_stream_file(tmp_path, NEWS_DATA, [make_article("AAA", "attached", 1)])
    news_table.attach(f"{tmp_path}/news_data.parquet")
    news_table.append(create_df(spark, NEWS_DATA, [make_article("AAA", "second", 1)]))
    news_table.compact()
    with crash_at(NEWS_DATA.name):
        news_table.append(
            create_df(spark, NEWS_DATA, [make_article("AAA", "uncommitted", 1)])
        )
    run_stream()
    assert sorted(seen_urls) == ["attached", "first", "second"]


def test_streaming_load_ingests_payloads_as_they_arrive(spark, landing, warehouse):
    def deliver_payload(day_number: int) -> None:
        landing.deliver(
            HISTORY,
            create_df(
                spark,
                HISTORY.payloads,
                [
                    make_payload(
                        day_number, make_api_history(AAA=[make_api_bar(day_number)])
                    )
                ],
            ),
        )

    query = start_load(landing, warehouse, HISTORY, every="100 milliseconds")
    try:
        for day_number in (1, 2):
            deliver_payload(day_number)
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(warehouse.read(HISTORICAL_DATA), "date") == [
        (day(1),),
        (day(2),),
    ]


def test_backlog_is_split_into_batches_without_splitting_overview_runs(
    spark, landing, warehouse, monkeypatch
):
    monkeypatch.setattr("tapehouse.sources.landing.BYTES_PER_BATCH", 1)
    for payload_id, overview in enumerate([make_api_overview(), {}]):
        landing.deliver(
            HISTORY,
            create_df(
                spark,
                HISTORY.payloads,
                [make_payload(payload_id, make_api_history(AAA=[make_api_bar()]))],
            ),
        )
        landing.deliver(
            OVERVIEWS,
            create_df(
                spark,
                OVERVIEWS.payloads,
                [make_payload(payload_id, overview, run_id=1)],
            ),
        )
    load_feeds(landing, warehouse, HISTORY, OVERVIEWS)
    assert (
        warehouse.table(HISTORICAL_DATA).head.version
        == warehouse.read(HISTORICAL_DATA).count()
        == 2
    )
    assert (
        to_sorted_tuples(warehouse.read(load_log(OVERVIEWS)), "status")
        == [("rejected",)] * 2
    )
