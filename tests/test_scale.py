"""Tests for cluster efficiency: scan pruning, shuffle counts, skew handling and shared storage."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tapehouse.catalog import QUERIES
from tapehouse.errors import MissingInput
from tapehouse.ingest.loads import load_feeds, load_log
from tapehouse.ingest.verdicts import without_copies
from tapehouse.models.facts import build_scratch_fact_warehouse
from tapehouse.models.repairs import remove_duplicates
from tapehouse.operators import joins, key_filter
from tapehouse.operators.asof import asof_join
from tapehouse.operators.ranking import with_row_number
from tapehouse.schemas import FACT_STOCKS
from tapehouse.session import new_scratch_folder, get_shared_folder
from tapehouse.sources.exports import Export
from tapehouse.sources.feeds import FEEDS, OVERVIEWS
from tests.samples import (
    make_api_article,
    make_api_bar,
    make_api_history,
    make_api_news,
    make_api_overview,
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_article,
)
from tests.support import (
    SLOW_PLAN_OPERATORS,
    assert_same_rows,
    create_df,
    get_physical_plan,
    recorded_plans,
    to_sorted_tuples,
    write_export,
)


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_historical_bars", 0),
        ("news_since_cutoff", 0),
        ("bar_sanity_violations", 1),
        ("current_company_profiles", 1),
        ("daily_returns_volatility", 2),
        ("moving_average_crossovers", 2),
        ("max_drawdown", 2),
        ("exponential_price_indicators", 2),
        ("ticker_risk_summary", 2),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


def get_shuffled_columns(plans: list[str]) -> set[str]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", "\n".join(plans), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_load_does_not_shuffle_payload_bodies_or_staging_columns(
    spark, data_root, landing, warehouse, feed
):
    with recorded_plans(spark) as plans:
        for _ in range(2):
            Export(spark, data_root / "sf0.001").deliver_to(landing, feed)
            load_feeds(landing, warehouse, feed)
    shuffled_columns = get_shuffled_columns(plans)
    assert "payload_id" in shuffled_columns and not shuffled_columns & {
        "body",
        "document",
        *feed.staging.columns,
    }


def test_overview_load_computes_payload_statuses_once(spark, landing, warehouse):
    valid_overview = make_api_overview()
    responses = [
        (1, valid_overview, 1),
        (1, valid_overview, 1),
        (2, None, 1),
        (3, valid_overview, 2),
        (4, {}, 2),
        (5, valid_overview, None),
    ]
    payloads = [
        make_payload(payload_id, body, run_id=run_id)
        for payload_id, body, run_id in responses
    ]
    landing.deliver(OVERVIEWS, create_df(spark, OVERVIEWS.payloads, payloads))
    with recorded_plans(spark) as plans:
        load_feeds(landing, warehouse, OVERVIEWS)
    statuses = to_sorted_tuples(
        warehouse.read(load_log(OVERVIEWS)), "payload_id", "status"
    )
    assert statuses == [
        (1, "accepted"),
        (2, "skipped"),
        (3, "rejected"),
        (4, "rejected"),
        (5, "accepted"),
    ]
    assert warehouse.read(OVERVIEWS.staging).count() == 2
    assert sum("its run holds the faulty payload" in plan for plan in plans) == 1


@pytest.mark.parametrize(
    ("name", "scans"), [("bars_with_company_asof", 2), ("ticker_feed_freshness", 1)]
)
def test_historical_data_scan_count(spark, data_root, configure, name, scans):
    configure({"spark.sql.adaptive.enabled": False})
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, str(data_root / "sf0.001")).toArrow()
    assert "".join(plans).count("historical_data.parquet") == scans


@pytest.mark.parametrize(
    "name", ["run_warehouse_end_to_end", "merge_fact_stocks", "ticker_daily_mart"]
)
def test_write_plans_contain_no_slow_operators(spark, tmp_path, name):
    export_path = write_export(
        tmp_path,
        historical_data=[make_bar("A", 1)],
        incoming_bars=[make_incoming_bar(1, 1, make_bar("A", 1, 11.0))],
    )
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, export_path)
    assert "WriteFiles" in "".join(plans) and not [
        operator for operator in SLOW_PLAN_OPERATORS if operator in "".join(plans)
    ]


def test_view_snapshot_diff_shuffles_ids_once_and_prunes_article_text(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    articles = [
        make_article("AAA", "a", 1),
        make_article("AAA", "a", 9, date=None),
        *[make_article(None, None, 1, date=None)] * 2,
    ]
    export_path = write_export(
        tmp_path,
        historical_data=[make_bar("AAA", 2), make_bar("AAA", 2), make_bar(None, None)],
        history_payloads=[
            make_payload(
                1,
                make_api_history(
                    AAA=[make_api_bar(2), make_api_bar(3), make_api_bar(3)]
                ),
            )
        ],
        daily_data=[make_bar(None, None)] * 2,
        news_data=articles,
        news_payloads=[
            make_payload(
                1, make_api_news(AAA=[make_api_article("a"), make_api_article("b")])
            )
        ],
    )
    with recorded_plans(spark) as plans:
        actual = to_sorted_tuples(
            QUERIES["staging_views_follow_loads"](spark, export_path)
        )
    assert actual == [
        ("stg_company_info_data", 0, 0, 0, 0, None),
        ("stg_daily_data", 2, 2, 0, 0, None),
        ("stg_historical_data", 3, 6, 1, 0, day(3)),
        ("stg_news_data", 2, 3, 2, 1, day(62)),
    ]
    assert sum("id" in get_shuffled_columns([plan]) for plan in plans) == 1
    assert not [plan for plan in plans if "view_name" in plan and "summary" in plan]


def test_deduplication_rewrites_only_affected_partitions_and_uses_broadcast_joins(
    spark, tmp_path
):
    bars = [
        make_bar(symbol, day_number) for symbol in "AB" for day_number in (1, 2, 3)
    ] + [make_bar("A", 2, 11.0)]
    warehouse = build_scratch_fact_warehouse(
        Export(spark, write_export(tmp_path, historical_data=bars))
    )
    with recorded_plans(spark) as plans:
        assert remove_duplicates(warehouse).toArrow().num_rows == 6
    assert warehouse.table(FACT_STOCKS).head.added_partitions == {day(2)}
    assert "SortMergeJoin" not in "".join(plans)


@pytest.mark.parametrize("cells", [1, 2**20])
def test_deduplication_avoids_shuffle_joins_with_many_duplicate_keys(
    spark, tmp_path, configure, monkeypatch, cells
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_filter, "FILTER_CELLS", cells)
    symbols = [None, *(f"S{i:02d}" for i in range(59))]
    bars = [
        make_bar(symbol, day_number, 10.0)
        for symbol in symbols
        for day_number in (1, 2)
    ]
    bars += [make_bar(symbol, 2, 11.0) for symbol in symbols[:30]] * 2
    warehouse = build_scratch_fact_warehouse(
        Export(spark, write_export(tmp_path, historical_data=bars))
    )
    with recorded_plans(spark) as plans:
        actual = remove_duplicates(warehouse).toArrow()
    assert to_sorted_tuples(
        actual, "symbol", "date", "close", "copies", "versions"
    ) == [
        (
            symbol,
            day(day_number),
            *(
                (11.0, 3, 2)
                if day_number == 2 and symbol in symbols[:30]
                else (10.0, 1, 1)
            ),
        )
        for symbol in symbols
        for day_number in (1, 2)
    ]
    assert_same_rows(
        warehouse.read(FACT_STOCKS), actual.drop_columns(["copies", "versions"])
    )
    assert not re.search("SortMergeJoin|ShuffledHashJoin", "".join(plans))


def test_price_queries_prune_columns_and_push_down_filters(plan):
    physical_plan = plan("market_breadth")
    assert set(re.findall(r"ReadSchema: struct<(.*?)>", physical_plan)) == {
        "symbol:string,date:date,adjclose:double"
    }
    assert physical_plan.count("GreaterThan(adjclose,0.0)") == 2


def test_date_filter_is_pushed_down_to_scan(plan):
    assert "GreaterThanOrEqual(date,2025-01-02)" in plan("select_tracked_history")


@pytest.mark.parametrize("name", ["top_daily_movers", "latest_three_headlines"])
def test_top_n_queries_apply_partial_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "join",
    [
        lambda df: joins.lookup_join(df, df.groupBy("load_id").count(), ["load_id"]),
        lambda df: asof_join(
            df, df.groupBy("load_id", "date").count(), "load_id", "date"
        ),
        lambda df: without_copies(df, df.filter("fault IS NOT NULL")),
    ],
    ids=["lookup_join", "asof_join", "without_copies"],
)
def test_skewed_partition_is_split_when_broadcast_is_disabled(
    spark, configure, monkeypatch, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    id_col = F.col("id")
    skewed_df = spark.range(60_000, numPartitions=8).withColumns(
        {
            "load_id": F.when(id_col % 3 == 0, 0).otherwise(id_col % 1_000),
            "date": F.date_add(F.lit(day(1)), (id_col % 2).cast("int")),
            "fault": F.when(id_col == 1, "close"),
        }
    )
    joined_df = join(skewed_df.withColumn("copy", F.col("load_id")))
    joined_df.toArrow()
    assert "skew=true" in get_physical_plan(joined_df)


def test_salting_distributes_duplicate_rows_without_changing_result(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    configure({"spark.sql.shuffle.partitions": 16})
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    skewed_df = spark.range(9_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(50).selectExpr("nullif(id, 49) AS key", "id AS value")
    salted_df = joins.salted_join(skewed_df, lookup_df, ["key"])
    assert_same_rows(salted_df, joins.lookup_join(skewed_df, lookup_df, ["key"]))
    assert (
        max(Counter(salted_df.select(F.spark_partition_id()).collect()).values())
        < 1_500
    )


def test_row_numbers_survive_loss_of_shuffle_output_and_cached_blocks(spark):
    ranked_df = with_row_number(
        spark.range(1_000).withColumn("group", F.lit("one")), ["group"], [F.desc("id")]
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert to_sorted_tuples(ranked_df, "id", "place") == [
        (i, 1_000 - i) for i in range(1_000)
    ]


def make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a SparkSession stub with only the attributes needed to resolve the shared folder."""
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: checkpoint_dir
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folder_is_under_cluster_checkpoint_dir():
    assert new_scratch_folder(make_stub_session("yarn", "hdfs:///shared/")).startswith(
        "hdfs:///shared/tapehouse-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
