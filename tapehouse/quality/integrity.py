"""Integrity checks for the core tables: null keys, duplicate IDs, orphaned rows and invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.sentiment import sentiment_score
from tapehouse.models.series import read_bars
from tapehouse.models.staging import stage_companies, stage_news
from tapehouse.operators.joins import union_all
from tapehouse.schemas import COMPANY_INFO_DATA, NEWS_DATA
from tapehouse.sources.tables import read_table


def run_integrity_checks(
    fact: DataFrame, dim_company: DataFrame, dim_news: DataFrame
) -> DataFrame:
    """Return one row per integrity check with its checked and failed row counts.

    Each table is read once and aggregated by symbol. Orphans then appear as symbols without company rows, which avoids
    joining the large tables.
    """
    is_orphan = F.col("symbol").isNotNull() & F.col("company_rows").isNull()
    failure_counts = {
        "fact_null_key": F.col("fact_null_keys"),
        "fact_repeated_id": F.col("fact_rows") - F.col("fact_ids"),
        "fact_without_company": F.when(is_orphan, F.col("fact_rows")),
        "company_null_key": F.col("company_null_keys"),
        "news_null_key": F.col("news_null_keys"),
        "news_without_company": F.when(is_orphan, F.col("news_rows")),
        "news_unknown_label": F.col("unknown_labels"),
        "news_published_after_load": F.col("published_after_load"),
    }
    check_results = [
        _build_check_result(name, failure_count)
        for name, failure_count in failure_counts.items()
    ]
    return (
        _count_by_symbol(fact, dim_company, dim_news)
        .agg(F.array(*check_results).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def _build_check_result(check_name: str, failure_count: Column) -> Column:
    table = check_name.partition("_")[0]
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.coalesce(F.sum(f"{table}_rows"), F.lit(0)).alias("checked_rows"),
        F.coalesce(F.sum(failure_count), F.lit(0)).alias("failed_rows"),
    )


def _count_by_symbol(
    fact: DataFrame, dim_company: DataFrame, dim_news: DataFrame
) -> DataFrame:
    """Return one row per symbol with counts from all three tables. Counts are null where a table lacks the symbol."""

    def has_null_key(key_column: str) -> Column:
        return F.col("symbol").isNull() | F.col(key_column).isNull()

    key_counts = fact.groupBy("symbol", "date").count()
    fact_counts = key_counts.groupBy("symbol").agg(
        F.sum("count").alias("fact_rows"),
        F.count("*").alias("fact_ids"),
        F.sum(F.when(has_null_key("date"), F.col("count"))).alias("fact_null_keys"),
    )
    company_counts = dim_company.groupBy("symbol").agg(
        F.count("*").alias("company_rows"),
        F.count_if(has_null_key("date")).alias("company_null_keys"),
    )
    news_counts = dim_news.groupBy("symbol").agg(
        F.count("*").alias("news_rows"),
        F.count_if(has_null_key("url")).alias("news_null_keys"),
        F.count_if(sentiment_score().isNull()).alias("unknown_labels"),
        F.count_if(F.col("time_published") > F.col("date")).alias(
            "published_after_load"
        ),
    )
    unioned = union_all([fact_counts, company_counts, news_counts])
    return unioned.groupBy("symbol").agg(
        *[F.sum(name).alias(name) for name in unioned.columns if name != "symbol"]
    )


def warehouse_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight integrity checks on the core tables that a full build from staging would produce."""
    dim_company = stage_companies(read_table(spark, folder, COMPANY_INFO_DATA))
    return run_integrity_checks(
        read_bars(spark, folder),
        dim_company,
        stage_news(read_table(spark, folder, NEWS_DATA)),
    )
