"""End-to-end CLI tests covering typical operator workflows."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from tapehouse.catalog import QUERIES
from tapehouse.cli import main
from tapehouse.schemas import DIM_NEWS, FACT_STOCKS, NEWS_DATA
from tapehouse.streaming.quotes import INTRADAY_BARS
from tests import samples
from tests.samples import (
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_snapshot,
    make_article,
)
from tests.support import create_df, to_sorted_tuples, write_export


@pytest.fixture
def export(tmp_path) -> str:
    return write_export(
        tmp_path / "export",
        historical_data=[make_bar("AAA", 1), make_bar("AAA", 1)],
        company_info_data=[make_snapshot("AAA", 1)],
        news_data=[make_article("AAA", "a", 1)],
        ticker_universe=[{"symbol": "AAA"}],
        history_payloads=[
            make_payload(1, samples.make_api_history(AAA=[samples.make_api_bar(2)]))
        ],
        news_payloads=[
            make_payload(1, samples.make_api_news(AAA=[samples.make_api_article("b")]))
        ],
        incoming_bars=[
            make_incoming_bar(1, 1, make_bar("AAA", 1, 12.0)),
            make_incoming_bar(2, 1, make_bar("BBB", 1)),
        ],
    )


@pytest.fixture
def command(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root])


def test_adopt_run_check_and_repair(
    command, export, landing, warehouse, tmp_path, capsys
):
    assert command("adopt", "--export", export, "--landing", landing.root) == 0
    assert command("run", "--landing", landing.root, "--run-id", "first") == 0
    assert command("check") == 1
    assert "FAIL  fact_repeated_id: 1 of 3 rows" in capsys.readouterr().out
    command("deduplicate")
    assert command("check") == 0

    command("upsert", "--deliveries", f"{export}/incoming_bars.parquet")
    statement = (
        "SELECT close FROM fact_stocks SEMI JOIN stg_historical_data USING (stock_id)"
    )
    command("sql", statement, "--output", str(tmp_path / "closes"))
    assert to_sorted_tuples(pq.read_table(tmp_path / "closes")) == [(10.0,), (12.0,)]

    query_args = [
        "--set",
        "first=2025-01-02",
        "last=2025-01-02",
        "--output",
        str(tmp_path / "window"),
    ]
    main(["query", "select_tracked_history", warehouse.root, *query_args])
    assert to_sorted_tuples(pq.read_table(tmp_path / "window"), "date") == [(day(2),)]


def test_late_bars_are_added_to_fact_table_only_on_request(
    command, export, warehouse, capsys
):
    delivery_args = ["--deliveries", f"{export}/incoming_bars.parquet"]
    command("adopt", "--export", export)
    command("build", "--select", "fact_stocks")
    command("catch-up", *delivery_args)
    assert warehouse.read(FACT_STOCKS).count() == 2
    command("add-late", *delivery_args)
    capsys.readouterr()
    command("compact", "fact_stocks")
    assert len(capsys.readouterr().out.splitlines()) == 3
    assert warehouse.read(FACT_STOCKS).count() == 3
    command("backfill", "--first", "2025-01-01", "--last", "2025-01-01")
    assert warehouse.read(FACT_STOCKS).count() == 4


def test_saved_responses_load_into_new_warehouse(
    command, landing, warehouse, tmp_path, capsys
):
    (tmp_path / "answers").mkdir()
    (tmp_path / "answers" / "1.json").write_text(json.dumps([samples.make_api_quote()]))
    main(
        [
            "land",
            "quote",
            "--answers",
            str(tmp_path / "answers"),
            "--landing",
            landing.root,
        ]
    )
    main(
        [
            "query",
            "payload_load_report",
            landing.root,
            "--output",
            str(tmp_path / "dry_run"),
        ]
    )
    assert to_sorted_tuples(
        pq.read_table(tmp_path / "dry_run"), "feed", "loadable_rows"
    ) == [("quote", 1)]

    command("load", "--landing", landing.root, "--feeds", "quote")
    assert re.search(r"quote\|accepted\| *1\| *1", capsys.readouterr().out)
    command("carry", "quote", "--landing", landing.root)
    assert to_sorted_tuples(warehouse.read(FACT_STOCKS), "symbol", "close") == [
        ("AAA", 10.0)
    ]
    command("stream", "intraday_bars", "--source", landing.root)
    assert to_sorted_tuples(warehouse.read(INTRADAY_BARS), "symbol", "ticks") == [
        ("AAA", 1)
    ]


def test_stream_reads_staging_table_across_loads_and_compaction(
    command, export, landing, warehouse
):
    command("adopt", "--export", export, "--landing", landing.root)
    command("stream", "dim_news")
    assert to_sorted_tuples(warehouse.read(DIM_NEWS), "url") == [("a",)]
    command("load", "--landing", landing.root, "--feeds", "news")
    command("compact", "news_data")
    command("stream", "dim_news")
    assert to_sorted_tuples(warehouse.read(DIM_NEWS), "url") == [("a",), ("b",)]


def test_saved_model_labels_articles(spark, command, warehouse, capsys):
    labels = {"soars": "Bullish", "slumps": "Bearish", "Slumps again": "None"}
    articles = [
        make_article("AAA", title, -99, label, title=title)
        for title, label in labels.items()
    ]
    warehouse.table(NEWS_DATA).append(create_df(spark, NEWS_DATA, articles))
    command("build", "--select", "dim_news")
    main(
        [
            "query",
            "news_sentiment_classifier",
            warehouse.root,
            "--set",
            f"target={warehouse.root}",
        ]
    )
    command("label-news")
    assert re.search(r"Slumps again\| *Bearish", capsys.readouterr().out)


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_reports_unknown_parameter_and_missing_table_errors(
    spark, command, export, capsys
):
    assert (
        main(["query", "select_tracked_history", export, "--set", "start=2025-01-01"])
        == 2
    )
    assert "no parameter start; it takes first, last" in capsys.readouterr().err
    assert command("check") == 2
    assert "There is no table fact_stocks" in capsys.readouterr().err
