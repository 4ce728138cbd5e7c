"""Explicit schemas and partitioning for every loaded or modelled table. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tapehouse.errors import InvalidInput

TEXT = StringType()
DATE = DateType()
NUMBER = DoubleType()
INTEGER = LongType()
POSITION = IntegerType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: Iterable[StructField]) -> StructType:
    """Concatenate schemas, preserving column order."""
    return StructType([column for schema in schemas for column in schema])


def null_columns(schema: Iterable[StructField]) -> list[Column]:
    """Return a typed null literal for each column in `schema`."""
    return [F.lit(None).cast(column.dataType).alias(column.name) for column in schema]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(1).select(*null_columns(schema)).limit(0)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by day, week or month of a date `column`, by hash bucket of the `hashed` columns, or by both.

    Null dates share a partition. A partition value is the period's start date, the bucket number, or a pair of both.
    """

    column: str | None = None
    granularity: str = "day"
    hashed: Sequence[str] = ()
    buckets: int = 1

    def __post_init__(self) -> None:
        object.__setattr__(self, "hashed", tuple(self.hashed))
        if self.granularity not in ("day", "week", "month"):
            raise InvalidInput(f"Unknown partition granularity: {self.granularity}")

    @property
    def inputs(self) -> set[str]:
        """The source columns that determine a row's partition."""
        return {self.column, *self.hashed} - {None}

    def folder_columns(self) -> dict[str, Column]:
        """Map each partition column name to its expression, in folder nesting order."""
        partition_columns = {}
        if self.column and self.granularity == "day":
            partition_columns[self.column] = F.col(self.column)
        elif self.column:
            partition_columns[f"{self.column}_{self.granularity}"] = F.trunc(
                self.column, self.granularity
            )
        if self.hashed:
            partition_columns["bucket"] = F.pmod(
                F.hash(*self.hashed), F.lit(self.buckets)
            )
        return partition_columns

    def value(self) -> Column:
        """Return an expression for each row's partition value."""
        partition_columns = [
            expr.alias(name) for name, expr in self.folder_columns().items()
        ]
        return (
            partition_columns[0]
            if len(partition_columns) == 1
            else F.struct(*partition_columns)
        )

    def holding(self, day: date) -> date:
        """Return the start date of the partition containing `day`."""
        day_offsets = {"day": 0, "week": day.weekday(), "month": day.day - 1}
        return day - timedelta(days=day_offsets[self.granularity])


@dataclass(frozen=True)
class TableSpec:
    """A table's logical name, schema and partitioning.

    `lineage` columns record a row's source. They are optional on write and are only read on request.
    An `append_only` table's folder exposes each committed row exactly once, so views and streams can read it directly.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    lineage: StructType = field(default_factory=StructType)
    append_only: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_bar_schema(vwap_column: str) -> StructType:
    return columns(
        symbol=TEXT,
        date=DATE,
        open=NUMBER,
        high=NUMBER,
        low=NUMBER,
        close=NUMBER,
        adjclose=NUMBER,
        volume=INTEGER,
        unadjustedvolume=INTEGER,
        change=NUMBER,
        changepercent=NUMBER,
        **{vwap_column: NUMBER},
        label=TEXT,
        changeovertime=NUMBER,
    )


BAR = _build_bar_schema("vwap")
BY_DAY = Partitioning("date")
BY_MONTH = Partitioning("date", "month")

# Raw market API responses: the JSON text in `body`, plus request metadata and the fetch time.

HISTORY_PAYLOADS = TableSpec(
    "history_payloads",
    columns(
        payload_id=INTEGER,
        fetched_at=TIMESTAMP_NTZ,
        from_date=DATE,
        to_date=DATE,
        body=TEXT,
    ),
)
QUOTE_PAYLOADS = TableSpec(
    "quote_payloads", columns(payload_id=INTEGER, fetched_at=TIMESTAMP_NTZ, body=TEXT)
)
OVERVIEW_PAYLOADS = TableSpec(
    "overview_payloads",
    columns(
        payload_id=INTEGER,
        fetched_at=TIMESTAMP_NTZ,
        run_id=INTEGER,
        symbol=TEXT,
        body=TEXT,
    ),
)
NEWS_PAYLOADS = TableSpec(
    "news_payloads", columns(payload_id=INTEGER, fetched_at=TIMESTAMP_NTZ, body=TEXT)
)

# Staging tables: append-only, with no keys or constraints. Bars are partitioned by month so refreshes prune old data.

_PAYLOAD_LINEAGE = columns(payload_id=INTEGER)
_HISTORY_PAYLOAD_LINEAGE = columns(
    payload_id=INTEGER, ticker_position=POSITION, day_position=POSITION
)

HISTORICAL_DATA = TableSpec(
    "historical_data", BAR, BY_MONTH, _HISTORY_PAYLOAD_LINEAGE, append_only=True
)
DAILY_DATA = TableSpec(
    "daily_data", _build_bar_schema("swap"), BY_MONTH, append_only=True
)
DAILY_QUOTES = TableSpec(
    "daily_quotes",
    columns(
        symbol=TEXT,
        name=TEXT,
        price=NUMBER,
        changespercentage=NUMBER,
        change=NUMBER,
        daylow=NUMBER,
        dayhigh=NUMBER,
        yearhigh=NUMBER,
        yearlow=NUMBER,
        marketcap=NUMBER,
        priceavg50=NUMBER,
        priceavg200=NUMBER,
        exchange=TEXT,
        volume=INTEGER,
        avgvolume=INTEGER,
        open=NUMBER,
        previousclose=NUMBER,
        eps=NUMBER,
        pe=NUMBER,
        sharesoutstanding=INTEGER,
        timestamp=DATE,
    ),
    lineage=_PAYLOAD_LINEAGE,
    append_only=True,
)

COMPANY_PROFILE = columns(
    symbol=TEXT,
    date=DATE,
    assettype=TEXT,
    name=TEXT,
    description=TEXT,
    exchange=TEXT,
    currency=TEXT,
    country=TEXT,
    sector=TEXT,
    industry=TEXT,
    marketcapitalization=INTEGER,
    dividendpershare=NUMBER,
    analysttargetprice=NUMBER,
)
ANALYST_RATINGS = columns(
    analystratingstrongbuy=INTEGER,
    analystratingbuy=INTEGER,
    analystratinghold=INTEGER,
    analystratingsell=INTEGER,
    analystratingstrongsell=INTEGER,
)
COMPANY_INFO_DATA = TableSpec(
    "company_info_data",
    concat_schemas(COMPANY_PROFILE, ANALYST_RATINGS),
    lineage=_PAYLOAD_LINEAGE,
    append_only=True,
)

_ARTICLE = columns(
    title=TEXT,
    url=TEXT,
    time_published=DATE,
    summary=TEXT,
    source=TEXT,
    overall_sentiment_label=TEXT,
)
NEWS_DATA = TableSpec(
    "news_data",
    concat_schemas(columns(symbol=TEXT, date=DATE), _ARTICLE),
    lineage=_PAYLOAD_LINEAGE,
    append_only=True,
)

STAGING_TABLES = (
    HISTORICAL_DATA,
    DAILY_DATA,
    DAILY_QUOTES,
    COMPANY_INFO_DATA,
    NEWS_DATA,
)

# Other inputs: individually delivered bars, and the universe of tracked tickers.

INCOMING_BARS = TableSpec(
    "incoming_bars",
    concat_schemas(columns(arrival_id=INTEGER, received_at=TIMESTAMP_NTZ), BAR),
)
TICKER_UNIVERSE = TableSpec("ticker_universe", columns(symbol=TEXT))

# Core tables.

FACT_STOCKS = TableSpec(
    "fact_stocks", concat_schemas(columns(stock_id=TEXT), BAR), BY_DAY
)
DIM_COMPANY = TableSpec(
    "dim_company",
    concat_schemas(
        columns(company_id=TEXT),
        COMPANY_PROFILE,
        columns(
            analyst_rating_buy=INTEGER,
            analystratinghold=INTEGER,
            analyst_rating_sell=INTEGER,
        ),
    ),
)
# Bucketed by the article key, so merging an article touches only one bucket.
DIM_NEWS = TableSpec(
    "dim_news",
    concat_schemas(columns(news_id=TEXT, symbol=TEXT), _ARTICLE, columns(date=DATE)),
    Partitioning(hashed=["symbol", "url"], buckets=32),
)

CORE_TABLES = (FACT_STOCKS, DIM_COMPANY, DIM_NEWS)


def get_date_column(spec: TableSpec) -> str:
    """Return the name of a staging or core table's date column."""
    return "timestamp" if spec.name == DAILY_QUOTES.name else "date"


def require_columns(spec: TableSpec, actual_columns: Iterable[str]) -> None:
    """Raise `InvalidInput` if declared columns are missing. The Parquet reader would otherwise fill them with nulls."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in spec.columns if name not in present]
    if missing:
        raise InvalidInput(f"{spec.name} lacks the columns {', '.join(missing)}")
