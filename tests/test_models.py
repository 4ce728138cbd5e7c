"""Tests for staging views, core tables and the jobs that build them, including crash recovery at each write."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import pytest

from tapehouse.analytics.prices import daily_returns_volatility
from tapehouse.errors import InvalidInput, MissingInput, ModelsFailed
from tapehouse.ingest.loads import load_feeds
from tapehouse.models.dimensions import (
    build_attribute_history,
    rebuild_dim_news,
    map_superseded_news_ids,
)
from tapehouse.models.facts import refresh_fact, build_scratch_fact_warehouse
from tapehouse.models.repairs import backfill, merge_deliveries, remove_duplicates
from tapehouse.models.staging import (
    STAGING_VIEWS,
    STG_DAILY_DATA,
    STG_HISTORICAL_DATA,
    stage_companies,
    stage_news,
)
from tapehouse.plans.feed_flows import forward_quotes
from tapehouse.plans.model_run import build_model_report, run_models
from tapehouse.plans.nightly import catch_up
from tapehouse.plans.warehouse_run import RUN_STARTS, run_warehouse, get_table_stats
from tapehouse.quality.bars import restated_bar_values
from tapehouse.schemas import (
    COMPANY_INFO_DATA,
    CORE_TABLES,
    DAILY_DATA,
    DAILY_QUOTES,
    DIM_NEWS,
    FACT_STOCKS,
    HISTORICAL_DATA,
    INCOMING_BARS,
    NEWS_DATA,
    STAGING_TABLES,
    TableSpec,
)
from tapehouse.sinks.commits import BatchId
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import HISTORY, NEWS, OVERVIEWS, QUOTES
from tests import samples
from tests.samples import (
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_snapshot,
    make_article,
)
from tests.support import (
    assert_same_rows,
    crash_at,
    create_df,
    to_sorted_tuples,
    write_export,
)


@pytest.fixture
def stage(spark, warehouse):
    """Create all staging tables and return a function that appends rows to one of them."""
    for spec in STAGING_TABLES:
        warehouse.table(spec).create()
    return lambda spec, *rows: warehouse.table(spec).append(
        create_df(spark, spec, rows)
    )


def test_view_includes_rows_appended_after_publish(spark, warehouse, stage):
    STG_HISTORICAL_DATA.publish(warehouse)
    stage(HISTORICAL_DATA, make_bar("AAA", 2))
    assert to_sorted_tuples(
        spark.sql("SELECT symbol, length(stock_id) FROM stg_historical_data")
    ) == [("AAA", 32)]


def test_view_reads_only_committed_rows_from_other_session_without_duplicates(
    spark, warehouse, stage
):
    STG_HISTORICAL_DATA.publish(warehouse)
    other_session = spark.newSession()
    history_table = Warehouse(other_session, warehouse.root).table(HISTORICAL_DATA)
    for symbol in ("AAA", "BBB"):
        history_table.append(
            create_df(other_session, HISTORICAL_DATA, [make_bar(symbol, 2)])
        )
    history_table.compact()
    with crash_at(HISTORICAL_DATA.name):
        history_table.append(
            create_df(other_session, HISTORICAL_DATA, [make_bar("CRASHED", 2)])
        )
    assert to_sorted_tuples(spark.table("stg_historical_data"), "symbol") == [
        ("AAA",),
        ("BBB",),
    ]
    assert (
        spark.read.parquet(f"{warehouse.root}/historical_data").count()
        == history_table.read().count()
        == 2
    )
    assert len(history_table.unused_folders()) == 1


@pytest.mark.parametrize("view", STAGING_VIEWS, ids=lambda view: view.name)
def test_view_matches_transform_of_attached_data(
    spark, warehouse, stage, messy_export, view
):
    view.publish(warehouse)
    Export(spark, messy_export).attach_to(warehouse, view.source)
    assert_same_rows(
        spark.table(view.name),
        view.transform(Export(spark, messy_export).read(view.source)),
    )


def test_register_tables_makes_all_tables_queryable_by_name(spark, warehouse, stage):
    for url in "ab":
        stage(NEWS_DATA, make_article("AAA", url, 1))
        rebuild_dim_news(warehouse)
    other_session = spark.newSession()
    table_names = Warehouse(other_session, warehouse.root).register_tables()
    assert table_names == sorted(spec.name for spec in (*STAGING_TABLES, DIM_NEWS))
    stage(NEWS_DATA, make_article("AAA", "c", 1))
    assert [
        other_session.table(name).count()
        for name in ("dim_news", "news_data", "daily_data")
    ] == [2, 3, 0]


def test_missing_source_column_is_reported_in_error(spark, tmp_path):
    create_df(spark, HISTORICAL_DATA, [make_bar("AAA", 1)]).drop(
        "adjclose"
    ).write.parquet(f"{tmp_path}/historical_data.parquet")
    with pytest.raises(
        InvalidInput, match="historical_data lacks the columns adjclose"
    ):
        daily_returns_volatility(spark, str(tmp_path))


def test_incremental_refresh_skips_fact_files_and_old_staging_partitions(
    warehouse, stage
):
    stage(
        HISTORICAL_DATA, make_bar("AAA", 1), make_bar("AAA", None), make_bar("AAA", 40)
    )
    stage(DAILY_DATA, make_bar("AAA", 2))
    refresh_fact(warehouse)
    root = Path(warehouse.root)
    # Corrupt these files so the refresh fails if it reads any of them.
    for path in [
        *root.glob("fact_stocks/**/*.parquet"),
        *root.glob("*/*/date_month=2025-01-01/*.parquet"),
    ]:
        path.write_bytes(b"unreadable")
    stage(DAILY_DATA, make_bar("AAA", 41), make_bar("AAA", 70))
    commit = refresh_fact(warehouse)
    assert to_sorted_tuples(
        warehouse.table(FACT_STOCKS).read_added(commit), "date"
    ) == [(day(41),), (day(70),)]


def test_restatements_match_changes_applied_by_merge(spark, tmp_path):
    existing_bars = [
        make_bar("AAA", 1),
        make_bar("AAA", 1, low=9.0),
        make_bar("AAA", 1, low=9.0),
        make_bar(None, None),
        make_bar("BBB", 1),
    ]
    incoming_bars = [
        make_bar("AAA", 1),
        make_bar(None, None, volume=7),
        make_bar("BBB", 1, vwap=3.0, unadjustedvolume=4),
    ]
    deliveries = [
        make_incoming_bar(arrival_id, 1, row)
        for arrival_id, row in enumerate([make_bar("AAA", 1, 99.0), *incoming_bars])
    ]
    export = Export(
        spark,
        write_export(tmp_path, historical_data=existing_bars, incoming_bars=deliveries),
    )
    scratch_warehouse = build_scratch_fact_warehouse(export)
    before = scratch_warehouse.read(FACT_STOCKS).collect()
    merge_deliveries(scratch_warehouse, export.read(INCOMING_BARS))
    after = {row.stock_id: row for row in scratch_warehouse.read(FACT_STOCKS).collect()}
    comparisons = (
        (row.stock_id, column, row[column], after[row.stock_id][column])
        for row in before
        for column in row.asDict()
    )
    changes = Counter(
        comparison for comparison in comparisons if comparison[2] != comparison[3]
    )
    actual = (
        restated_bar_values(spark, export.folder)
        .drop("symbol", "date", "arrival_id")
        .collect()
    )
    assert len(actual) == 4 and {row[:-1]: row.stored_rows for row in actual} == changes


def test_daily_data_rejects_quotes_schema(spark, warehouse, tmp_path):
    create_df(spark, DAILY_QUOTES, []).write.parquet(str(tmp_path / "quotes"))
    with pytest.raises(
        ValueError,
        match="daily_data lacks the columns date, high, low, close, adjclose",
    ):
        warehouse.table(DAILY_DATA).attach(str(tmp_path / "quotes"))
    warehouse.table(TableSpec(DAILY_DATA.name, DAILY_QUOTES.schema)).create()
    with pytest.raises(ValueError, match="swap, label, changeovertime"):
        STG_DAILY_DATA.publish(warehouse)


def test_snapshot_deduplication_keeps_same_row_regardless_of_input_order(spark):
    rows = [
        make_snapshot(
            "AAA", 1, name="b", dividendpershare=math.nan, analystratinghold=1
        ),
        make_snapshot(
            "AAA", 1, name="b", dividendpershare=math.inf, analystratinghold=2
        ),
        make_snapshot("AAA", 1, name=None, sector="z", analystratinghold=3),
        make_snapshot("AAA", 2, analystratinghold=4),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = stage_companies(
            create_df(spark, COMPANY_INFO_DATA, input_rows)
        )
        assert to_sorted_tuples(deduplicated_df, "analystratinghold", "sector") == [
            (1, None),
            (4, None),
        ]


def test_reloaded_article_gets_new_id_mapped_from_old_id(spark):
    original = make_article("AAA", "a", 1)
    reloaded = make_article("AAA", "a", 1, date=day(5))
    before_df = create_df(spark, NEWS_DATA, [original])
    after_df = create_df(spark, NEWS_DATA, [original, reloaded])
    [old_id], [new_id] = to_sorted_tuples(
        stage_news(before_df), "news_id"
    ), to_sorted_tuples(stage_news(after_df), "news_id")
    assert old_id != new_id
    assert to_sorted_tuples(
        map_superseded_news_ids(after_df), "old_news_id", "current_news_id"
    ) == [old_id + new_id]


def test_reverting_attributes_creates_new_scd2_version(spark):
    rows = [
        make_snapshot("AAA", day_number, name=name)
        for day_number, name in enumerate([None, None, "Aaa", None], start=1)
    ]
    history_df = build_attribute_history(create_df(spark, COMPANY_INFO_DATA, rows))
    assert to_sorted_tuples(
        history_df, "version", "name", "valid_from", "valid_to", "snapshots"
    ) == [
        (1, None, day(1), day(3), 2),
        (2, "Aaa", day(3), day(4), 1),
        (3, None, day(4), None, 1),
    ]


def test_failed_rebuild_leaves_dimension_readable(warehouse, stage):
    stage(NEWS_DATA, make_article("AAA", "a", 1))
    rebuild_dim_news(warehouse)
    stage(NEWS_DATA, make_article("AAA", "b", 1))
    with crash_at(DIM_NEWS.name):
        rebuild_dim_news(warehouse)
    assert to_sorted_tuples(warehouse.read(DIM_NEWS), "url") == [("a",)]


def test_late_arriving_bars_require_backfill_or_full_refresh(warehouse, stage):
    stage(HISTORICAL_DATA, make_bar("AAA", 5))
    refresh_fact(warehouse)
    stage(DAILY_DATA, make_bar("BBB", 1), make_bar("BBB", 5), make_bar("BBB", 6))
    refresh_fact(warehouse)
    assert to_sorted_tuples(warehouse.read(FACT_STOCKS), "symbol", "date") == [
        ("AAA", day(5)),
        ("BBB", day(6)),
    ]
    backfill(warehouse, day(2), day(5))
    assert warehouse.read(FACT_STOCKS).count() == 3
    refresh_fact(warehouse, full_refresh=True)
    assert warehouse.read(FACT_STOCKS).count() == 4


def test_backfill_requires_existing_fact_table(warehouse, stage):
    stage(HISTORICAL_DATA, make_bar("AAA", 1), make_bar("AAA", 2))
    with pytest.raises(MissingInput, match="no table fact_stocks"):
        backfill(warehouse, day(2), day(2))


def test_remove_duplicates_is_idempotent(warehouse, stage):
    stage(HISTORICAL_DATA, make_bar("AAA", 1, 10.0), make_bar("AAA", 1, 10.0))
    stage(DAILY_DATA, make_bar("AAA", 1, 11.0))
    refresh_fact(warehouse)
    assert to_sorted_tuples(
        remove_duplicates(warehouse), "close", "copies", "versions"
    ) == [(11.0, 3, 2)]
    assert to_sorted_tuples(
        remove_duplicates(warehouse), "close", "copies", "versions"
    ) == [(11.0, 1, 1)]
    assert warehouse.read(FACT_STOCKS).columns == FACT_STOCKS.columns


def test_missing_source_blocks_only_downstream_models(warehouse):
    for spec in (HISTORICAL_DATA, COMPANY_INFO_DATA, NEWS_DATA):
        warehouse.table(spec).create()
    with pytest.raises(ModelsFailed) as exc_info:
        run_models(warehouse)
    assert (list(exc_info.value.errors), exc_info.value.skipped) == (
        ["stg_daily_data"],
        ["fact_stocks"],
    )
    assert [warehouse.table(spec).exists for spec in CORE_TABLES] == [False, True, True]


def test_run_models_builds_only_selected_models_and_is_idempotent(warehouse, stage):
    stage(HISTORICAL_DATA, make_bar("AAA", 1), make_bar("AAA", 1), make_bar(None, 3))
    for _ in range(2):
        run_models(warehouse, ["fact_stocks"])
        report_df = build_model_report(warehouse, ["fact_stocks"])
        assert to_sorted_tuples(report_df) == [
            ("fact_stocks", "incremental", 3, 2, day(1), day(3))
        ]
    assert [warehouse.table(spec).exists for spec in CORE_TABLES] == [
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="Unknown models: dim_weather"):
        run_models(warehouse, ["dim_weather"])


def test_quotes_are_forwarded_exactly_once_despite_compaction(
    spark, landing, warehouse
):
    for i, symbol in enumerate(["AAA", "BBB"]):
        landing.deliver(
            QUOTES,
            create_df(
                spark,
                QUOTES.payloads,
                [make_payload(i, [samples.make_api_quote(symbol)])],
            ),
        )
        load_feeds(landing, warehouse, QUOTES)
        warehouse.table(DAILY_QUOTES).compact()
        forward_quotes(warehouse)
    forward_quotes(warehouse)
    assert to_sorted_tuples(warehouse.read(DAILY_DATA), "symbol") == [
        ("AAA",),
        ("BBB",),
    ]


@pytest.mark.parametrize("table", ["historical_data", "fact_stocks", "nightly_runs"])
def test_interrupted_nightly_run_completes_on_restart(spark, warehouse, stage, table):
    stage(HISTORICAL_DATA, make_bar("AAA", 1))
    refresh_fact(warehouse)
    bars = [
        (1, make_bar("AAA", 2)),
        (2, make_bar("BBB", 2)),
        (2, make_bar("AAA", 3)),
        (3, make_bar("BBB", None)),
    ]
    deliveries_df = create_df(
        spark,
        INCOMING_BARS,
        [make_incoming_bar(arrival_id, *row) for arrival_id, row in enumerate(bars)],
    )
    with crash_at(table, after=1):
        catch_up(warehouse, deliveries_df)
    assert to_sorted_tuples(catch_up(warehouse, deliveries_df).drop("night")) == [
        (day(1), 1, 1, day(2), 2),
        (day(2), 2, 1, day(3), 3),
        (day(3), 1, 0, day(3), 3),
    ]
    assert warehouse.read(HISTORICAL_DATA).count() == 5


@pytest.mark.parametrize("table", ["news_load_log", "daily_data", "fact_stocks"])
def test_restarted_run_report_matches_uninterrupted_run(
    spark, landing, warehouse, table
):
    responses = [
        (
            HISTORY,
            samples.make_api_history(
                AAA=[samples.make_api_bar(2), samples.make_api_bar(3)]
            ),
        ),
        (QUOTES, [samples.make_api_quote()]),
        (OVERVIEWS, samples.make_api_overview()),
        (NEWS, samples.make_api_news(AAA=[samples.make_api_article("a")] * 2)),
    ]
    for feed, body in responses:
        landing.deliver(
            feed, create_df(spark, feed.payloads, [make_payload(1, body, run_id=1)])
        )
    with crash_at(table):
        run_warehouse(landing, warehouse, "monday")
    assert to_sorted_tuples(
        run_warehouse(landing, warehouse, "monday"),
        "table_name",
        "rows_before",
        "rows_after",
    ) == [
        ("company_info_data", 0, 1),
        ("daily_data", 0, 1),
        ("daily_quotes", 0, 1),
        ("dim_company", 0, 1),
        ("dim_news", 0, 1),
        ("fact_stocks", 0, 3),
        ("historical_data", 0, 2),
        ("news_data", 0, 2),
    ]


def test_run_report_does_not_rescan_files_counted_at_start(
    spark, landing, warehouse, stage
):
    stage(HISTORICAL_DATA, make_bar("AAA", 5), make_bar("AAA", 5), make_bar(None, None))
    stage(DAILY_DATA, make_bar(None, None))
    stage(NEWS_DATA, *[make_article(None, None, 1)] * 2)
    run_models(warehouse)
    existing_files = list(Path(warehouse.root).glob("**/part-*.parquet"))
    for feed, body in [
        (HISTORY, samples.make_api_history(AAA=[samples.make_api_bar(2)])),
        (QUOTES, [samples.make_api_quote()]),
    ]:
        landing.deliver(feed, create_df(spark, feed.payloads, [make_payload(1, body)]))
    report_df = run_warehouse(landing, warehouse, "monday")
    # Corrupt these files so the report fails if it reads any of them.
    for path in existing_files:
        path.write_bytes(b"unreadable")
    assert to_sorted_tuples(report_df) == [
        ("company_info_data", 0, 0, None),
        ("daily_data", 1, 2, day(62)),
        ("daily_quotes", 0, 1, day(62)),
        ("dim_company", 0, 0, None),
        ("dim_news", 1, 1, day(1)),
        ("fact_stocks", 4, 5, day(62)),
        ("historical_data", 3, 4, day(5)),
        ("news_data", 2, 2, day(1)),
    ]


def test_table_stats_are_fully_recomputed_after_rewrite(warehouse, stage):
    stage(HISTORICAL_DATA, make_bar("AAA", 1))
    refresh_fact(warehouse)
    previous_stats_df = get_table_stats(warehouse)
    stage(HISTORICAL_DATA, make_bar("AAA", 2), make_bar("AAA", 2))
    refresh_fact(warehouse)
    remove_duplicates(warehouse)
    warehouse.table(HISTORICAL_DATA).compact()
    stats = to_sorted_tuples(
        get_table_stats(warehouse, previous_stats_df)
        .filter("row_count > 0")
        .drop("version")
    )
    assert stats == [("fact_stocks", 2, day(2)), ("historical_data", 3, day(2))]


def test_run_start_records_without_versions_are_supported(
    spark, landing, warehouse, stage
):
    stage(DAILY_DATA, make_bar("AAA", 1), make_bar("AAA", 2))
    start_record = {"run_id": "monday", "table_name": "daily_data", "rows_before": 1}
    warehouse.table(RUN_STARTS).append(
        create_df(spark, RUN_STARTS, [start_record]), BatchId("monday")
    )
    assert ("daily_data", 2, 2, day(2)) in to_sorted_tuples(
        run_warehouse(landing, warehouse, "tuesday")
    )
    assert to_sorted_tuples(run_warehouse(landing, warehouse, "monday")) == [
        ("daily_data", 1, 2, day(2))
    ]
