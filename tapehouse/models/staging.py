"""Staging models that add surrogate keys to loaded rows and conform them to the core table schemas."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.keys import COMPANY_ID, NEWS_ID, STOCK_ID
from tapehouse.functions.numbers import is_positive
from tapehouse.functions.ratings import BUY_RATINGS, SELL_RATINGS
from tapehouse.models.series import filter_not_null
from tapehouse.operators.dedupe import max_row_per_key
from tapehouse.schemas import (
    BAR,
    COMPANY_INFO_DATA,
    COMPANY_PROFILE,
    DAILY_DATA,
    DAILY_QUOTES,
    DIM_NEWS,
    HISTORICAL_DATA,
    NEWS_DATA,
    TableSpec,
    null_columns,
)
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.exports import Export
from tapehouse.sources.tables import read_table

# Maps quote column names to their daily bar equivalents.
_QUOTE_TO_BAR_COLUMNS = {
    "timestamp": "date",
    "dayhigh": "high",
    "daylow": "low",
    "price": "close",
    "changespercentage": "changepercent",
}


@dataclass(frozen=True)
class StagingView:
    """A non-materialized model, computed from its source table on every read.

    `columns` are SQL expressions, starting with the id. If `unique_by` is set, only the max row per key is kept.
    """

    name: str
    source: TableSpec
    columns: tuple[str, ...]
    unique_by: tuple[str, ...] = ()
    materialization: ClassVar[str] = "view"

    @property
    def id_column(self) -> str:
        return self.columns[0].split()[-1]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the model to a DataFrame with the source schema."""
        if self.unique_by:
            df = max_row_per_key(df.select(*self.source.columns), self.unique_by)
        return df.selectExpr(*self.columns)

    def select_from(self, relation: str) -> str:
        """Return the SQL query equivalent to `transform`.

        When `date` is compared first, the max row also has the max date. The date is then aggregated separately, so
        queries that only need keys, ids and dates do not read or shuffle any other column.
        """
        if self.unique_by:
            keys = ", ".join(self.unique_by)
            value_cols = [
                name for name in self.source.columns if name not in self.unique_by
            ]
            agg_sql = f"max(struct({', '.join(value_cols)})) AS kept"
            exprs = [f"kept.{name}" for name in value_cols]
            if value_cols[0] == "date":
                agg_sql += ", max(date) AS date"
                exprs[0] = "date"
            grouped_sql = f"SELECT {keys}, {agg_sql} FROM {relation} GROUP BY {keys}"
            relation = f"(SELECT {keys}, {', '.join(exprs)} FROM ({grouped_sql}))"
        return f"SELECT {', '.join(self.columns)} FROM {relation}"

    def read(
        self, warehouse: Warehouse, first: date | None = None, last: date = date.max
    ) -> DataFrame:
        """Read the model's current rows. If `first` is set, source months outside the date range may be pruned."""
        table = warehouse.existing(self.source)
        return self.transform(
            table.read(first and table.partitions_between("date", first, last))
        )

    def publish(self, warehouse: Warehouse) -> None:
        """Register the model as a SQL view. Fails if the source table or any of its columns is missing."""
        warehouse.publish_view(self.name, self.source, self.select_from)


# The daily feed names its VWAP column `swap`, and the company dimension collapses five analyst ratings into three.
_DAILY_COLUMNS = [
    "swap AS vwap" if name == "swap" else name for name in DAILY_DATA.columns
]
_RATING_COLUMNS = (
    f"{BUY_RATINGS} AS analyst_rating_buy",
    "analystratinghold",
    f"{SELL_RATINGS} AS analyst_rating_sell",
)
_COMPANY_COLUMNS = (COMPANY_ID, *COMPANY_PROFILE.fieldNames(), *_RATING_COLUMNS)

STG_HISTORICAL_DATA = StagingView(
    "stg_historical_data", HISTORICAL_DATA, (STOCK_ID, *BAR.fieldNames())
)
STG_DAILY_DATA = StagingView("stg_daily_data", DAILY_DATA, (STOCK_ID, *_DAILY_COLUMNS))
STG_COMPANY_INFO_DATA = StagingView(
    "stg_company_info_data", COMPANY_INFO_DATA, _COMPANY_COLUMNS, ("symbol", "date")
)
STG_NEWS_DATA = StagingView(
    "stg_news_data", NEWS_DATA, (NEWS_ID, *DIM_NEWS.columns[1:]), ("symbol", "url")
)

STAGING_VIEWS = (
    STG_HISTORICAL_DATA,
    STG_DAILY_DATA,
    STG_COMPANY_INFO_DATA,
    STG_NEWS_DATA,
)


def stage_history(history: DataFrame) -> DataFrame:
    """Add `stock_id` to every bar. No cleaning is applied, so duplicate bars share an id."""
    return STG_HISTORICAL_DATA.transform(history)


def company_rows(overviews: DataFrame) -> DataFrame:
    """Project all overviews to the company dimension schema."""
    return overviews.selectExpr(*STG_COMPANY_INFO_DATA.columns)


def stage_companies(overviews: DataFrame) -> DataFrame:
    """Return one snapshot per symbol and load date. Joining the result to bars on symbol alone causes fan-out."""
    return STG_COMPANY_INFO_DATA.transform(overviews)


def news_rows(news: DataFrame) -> DataFrame:
    """Project all loaded articles to the news dimension schema."""
    return news.selectExpr(*STG_NEWS_DATA.columns)


def stage_news(news: DataFrame) -> DataFrame:
    """Return the latest load of each article per ticker."""
    return STG_NEWS_DATA.transform(news)


def convert_quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Convert each quote to a `daily_data` row. Columns missing from quotes, such as the adjusted close, are null."""
    renamed = quotes.withColumnsRenamed(_QUOTE_TO_BAR_COLUMNS)
    missing_fields = [
        field for field in DAILY_DATA.schema if field.name not in renamed.columns
    ]
    return renamed.select("*", *null_columns(missing_fields)).select(
        *DAILY_DATA.columns
    )


def get_closing_bars(quotes: DataFrame) -> DataFrame:
    """Return one `daily_data` row per ticker and date, from the last (highest-volume) quote with a valid price."""
    valid_bars = filter_not_null(
        convert_quotes_to_bars(quotes), "symbol", "date"
    ).filter(is_positive("close"))
    return max_row_per_key(valid_bars, ["symbol", "date"], by=["volume", "close"])


def _publish_from_export(
    view: StagingView, spark: SparkSession, folder: str
) -> DataFrame:
    warehouse = Export(spark, folder).scratch_warehouse(view.source)
    view.publish(warehouse)
    return view.read(warehouse)


def stage_historical_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view `stg_historical_data` and return its rows."""
    return _publish_from_export(STG_HISTORICAL_DATA, spark, folder)


def stage_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the view `stg_daily_data` and return its rows."""
    return _publish_from_export(STG_DAILY_DATA, spark, folder)


def quotes_to_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stored quotes to the daily bar schema."""
    return convert_quotes_to_bars(read_table(spark, folder, DAILY_QUOTES))


def closing_quote_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce the stored quotes to one bar per ticker and date, for loading the fact table without duplicate ids."""
    return get_closing_bars(read_table(spark, folder, DAILY_QUOTES))
