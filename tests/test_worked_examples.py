"""Tests for each exact report against hand-computed results on small synthetic inputs, including edge cases."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tapehouse.catalog import QUERIES
from tapehouse.schemas import ANALYST_RATINGS
from tests.samples import (
    make_api_article,
    make_api_bar,
    make_api_history,
    make_api_news,
    make_bar,
    day,
    make_incoming_bar,
    make_payload,
    make_snapshot,
    make_article,
)
from tests.support import to_sorted_tuples, write_export

ANNUALIZATION_FACTOR = math.sqrt(252)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on an export of the given rows; positional rows populate historical_data."""

    def run_query(
        name: str, history: list[dict] = (), **tables: list[dict]
    ) -> list[tuple]:
        return to_sorted_tuples(
            QUERIES[name](
                spark, write_export(tmp_path / name, historical_data=history, **tables)
            )
        )

    return run_query


def make_price_bars(symbol: str, *closes: float, first: int = 1) -> list[dict]:
    return [
        make_bar(symbol, day_number, float(close))
        for day_number, close in enumerate(closes, start=first)
    ]


def make_ratings_snapshot(
    symbol: str, day_number: int, *rating_counts: int | None, **extra_fields: object
) -> dict:
    return make_snapshot(
        symbol,
        day_number,
        **dict(zip(ANALYST_RATINGS.fieldNames(), rating_counts)),
        **extra_fields,
    )


def make_quote(symbol: str, day_number: int, **extra_fields: object) -> dict:
    return {"symbol": symbol, "timestamp": day(day_number), **extra_fields}


def approx_rows(*rows: tuple) -> list:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_volatility_requires_twenty_returns(report):
    actual = report(
        "daily_returns_volatility",
        [
            *make_price_bars("A", *[1, 2] * 10),
            make_bar("A", 40, 1.0),
            make_bar("A", 2, 0.0),
        ],
    )
    # Ten returns of +1 and ten of -0.5 each deviate from the mean by 0.75.
    volatility = 0.75 * math.sqrt(20 / 19) * ANNUALIZATION_FACTOR
    assert actual[:2] == [("A", day(1), 1.0, None, None), ("A", day(2), 2.0, 1.0, None)]
    assert actual[19:] == approx_rows(
        ("A", day(20), 2.0, 1.0, None), ("A", day(40), 1.0, -0.5, volatility)
    )


def test_crossovers_are_detected_only_after_200th_price(report):
    early_bars = make_price_bars("EARLY", *[10] * 199, 60, 10)
    late_bars = make_price_bars("LATE", *[10] * 200, 15, 5)
    assert report("moving_average_crossovers", early_bars + late_bars) == approx_rows(
        ("LATE", day(201), "up", 15.0, 10.1, 10.025),
        ("LATE", day(202), "down", 5.0, 10.0, 10.0),
    )


def test_yearly_range_uses_365_day_window_and_ties_are_not_new_highs(report):
    assert report(
        "yearly_price_range",
        [*make_price_bars("A", 9, 5), *make_price_bars("A", 7, 8, 8, first=365)],
    ) == [
        ("A", day(1), 9, 9, 9, False, False),
        ("A", day(2), 5, 9, 5, False, True),
        ("A", day(365), 7, 9, 5, False, False),
        ("A", day(366), 8, 8, 5, True, False),
        ("A", day(367), 8, 8, 7, False, False),
    ]


def test_drawdown_breaks_ties_by_last_peak_and_first_trough(report):
    assert report(
        "max_drawdown",
        make_price_bars("A", 8, 6, 8, 4, 7, 4, 8)
        + make_price_bars("B", 4, 1, 3)
        + make_price_bars("C", 1, 1, 2),
    ) == [
        ("A", 0.5, day(3), day(4), day(7)),
        ("B", 0.75, day(1), day(2), None),
        ("C", 0.0, None, None, None),
    ]


def test_volume_spike_must_exceed_three_times_baseline(report):
    volumes = {
        "EXACT": [100] * 20 + [300],
        "OVER": [100] * 20 + [-1, 301],
        "SOON": [100] * 19 + [900],
    }
    bars = [
        make_bar(symbol, day_number, volume=volume)
        for symbol in volumes
        for day_number, volume in enumerate(volumes[symbol], start=1)
    ]
    assert report("volume_spikes", bars) == approx_rows(
        ("OVER", day(22), 301, 100.0, 3.01)
    )


def test_top_movers_break_ties_by_symbol_and_keep_top_ten(report):
    tied_bars = [
        row for symbol in "aJIHGFEDCB" for row in make_price_bars(symbol, 2, 3)
    ]
    actual = report(
        "top_daily_movers",
        tied_bars
        + make_price_bars("z", 1, 2)
        + make_price_bars("FLAT", 5, 5)
        + make_price_bars("DOWN", 4, 3),
    )
    assert [row[3] for row in actual] == [*"zBCDEFGHIJ", "DOWN"]
    assert actual[-2:] == [
        (day(2), "gainer", 10, "J", 3, 0.5),
        (day(2), "loser", 1, "DOWN", 3, -0.25),
    ]


def test_breadth_deduplicates_bars_and_compares_across_date_gaps(report):
    bars = (
        make_price_bars("A", 1, 2, 1) * 2
        + make_price_bars("B", 3, 3)
        + [make_bar("C", 1, 5.0), make_bar("C", 3, 4.0), make_bar("NEW", 3)]
    )
    assert report("market_breadth", bars) == [
        (day(2), 1, 0, 1, 1),
        (day(3), 0, 2, 0, -1),
    ]


def test_constant_price_gives_zero_or_null_beta_and_null_correlation(report):
    bars = make_price_bars("SWING", *[1, 2] * 30, 1) + make_price_bars(
        "STILL", *[5] * 61
    )
    bars += make_price_bars("ALONE", *[7] * 61, first=100) + make_price_bars(
        "SHORT", *[1, 2] * 30, first=200
    )
    assert report("market_beta", bars) == approx_rows(
        ("ALONE", 60, None, None, None),
        ("STILL", 60, 0.0, 0.0, None),
        ("SWING", 60, 2.0, 0.0, 1.0),
    )


def test_momentum_ranks_by_three_month_return_and_breaks_ties_by_symbol(report):
    january, april, may = 31, 120, 125
    closes = {"B": (1, 2, 3), "A": (1, 2, 1), "C": (4, 2, 2), "NEW": (None, 2, 2)}
    bars = [
        make_bar(symbol, *day_and_close)
        for symbol in closes
        for day_and_close in zip((january, april, may), closes[symbol])
    ]
    assert report(
        "momentum_quintile_returns", [*bars, make_bar("A", april - 1, 99.0)]
    ) == [
        (date(2025, 5, 1), 1, 1, -0.5, 0.0),
        (date(2025, 5, 1), 2, 1, 1.0, -0.5),
        (date(2025, 5, 1), 4, 1, 1.0, 0.5),
    ]


def test_monthly_bars_compute_volume_weighted_close(report):
    bars = [
        make_bar("A", 2, 10.0, open=9.0, low=8.0),
        make_bar("A", 31, 20.0, high=25.0, volume=300),
        make_bar("A", 9, volume=-1),
    ]
    assert report(
        "monthly_price_bars", [*bars, bars[0], make_bar("A", 32, 5.0, volume=0)]
    ) == [
        ("A", day(1), 9, 25, 8, 20, 400, 17.5, 2),
        ("A", day(32), 5, 5, 5, 5, 0, None, 1),
    ]


def test_stock_split_thresholds_are_exclusive(report):
    bars = [
        make_bar("A", day_number, float(factor), adjclose=1.0)
        for day_number, factor in enumerate([48, 40, 20, 25, 100], start=1)
    ]
    assert report("price_adjustment_events", bars) == [
        ("A", day(3), day(2), 2.0, "split"),
        ("A", day(5), day(4), 0.25, "reverse_split"),
    ]


def test_exponential_averages_are_seeded_with_first_value(report):
    actual = report(
        "exponential_price_indicators",
        make_price_bars("A", 100, 451, 100) + make_price_bars("B", 5, 5),
    )
    # A rise of 351 = 13 * 27 moves the fast and slow EMAs by 54 and 26, and the MACD signal by a fifth of their difference.
    assert actual[:2] == approx_rows(
        ("A", day(1), 100, 100.0, 100.0, 0.0, None),
        ("A", day(2), 451, 154.0, 126.0, 5.6, 100.0),
    )
    assert [actual[2][-1], actual[4][-1]] == [pytest.approx(100 * 13 / 14), None]


def test_adjusted_bars_remove_price_gap_caused_by_stock_split(report):
    pre_split_bars = [
        make_bar("A", day_number, 20.0, adjclose=10.0, high=22.0, low=18.0)
        for day_number in range(1, 14)
    ]
    actual = report(
        "adjusted_daily_bars",
        [*pre_split_bars, make_bar("A", 14, 15.0, high=26.0, low=14.0)],
    )
    assert actual[-2:] == approx_rows(
        ("A", day(13), 10.0, 11.0, 9.0, 10.0, 0.0, 2.0, None),
        ("A", day(14), 15.0, 26.0, 14.0, 15.0, 0.5, 16.0, 3.0),
    )


def test_risk_summary_uses_worst_three_of_sixty_returns_for_tail_risk(report):
    # The returns are -0.75, -0.5, -0.25, 3 and 56 zeros: the sum is 1.5 and the sum of squares is 9.875.
    actual = report(
        "ticker_risk_summary",
        make_price_bars("A", 32, 8, 4, 3, *[12] * 57)
        + make_price_bars("SHORT", *[1] * 60),
    )
    volatility = math.sqrt((9.875 - 1.5**2 / 60) / 59) * ANNUALIZATION_FACTOR
    downside_deviation = math.sqrt(0.875 / 60) * ANNUALIZATION_FACTOR
    assert actual == approx_rows(
        (
            "A",
            60,
            6.3,
            volatility,
            6.3 / volatility,
            6.3 / downside_deviation,
            0.25,
            0.5,
        )
    )


def test_asof_join_matches_same_day_snapshot(report):
    companies = [
        make_snapshot("A", 2, name="Old", sector="S"),
        make_snapshot("A", 40, name="New"),
        make_snapshot("A", 40, name="Ha"),
    ]
    bars = [make_bar("A", day_number) for day_number in (None, 1, 2, 39, 39, 40)]
    assert [
        row[4:7]
        for row in report("bars_with_company_asof", bars, company_info_data=companies)
    ] == [
        *[(None, None, None)] * 2,
        *[(day(2), "Old", "S")] * 3,
        (day(40), "New", None),
    ]


def test_sector_index_ignores_same_day_snapshot(report):
    companies = [
        make_snapshot(*key, sector="S", marketcapitalization=market_cap)
        for *key, market_cap in [("A", 1, 1), ("B", 2, 3)]
    ]
    assert report(
        "sector_index",
        make_price_bars("A", 1, 2, 4) + make_price_bars("B", 8, 4, 2),
        company_info_data=companies,
    ) == approx_rows(("S", day(2), 1, 1.0, 200.0), ("S", day(3), 2, -0.125, 175.0))


def test_industry_with_constant_returns_has_null_correlations(report):
    closes = {
        "A": [1, 2] * 10 + [1],
        "B": [2, 1] * 10 + [2],
        "C": [3] * 21,
        "D": [1, 2] * 10,
    }
    bars = [
        row for symbol in closes for row in make_price_bars(symbol, *closes[symbol])
    ]
    companies = [
        make_snapshot(symbol, 1, industry=symbol.lower()) for symbol in closes
    ] + [make_snapshot("A", 2)]
    assert report(
        "industry_return_correlations", bars, company_info_data=companies
    ) == approx_rows(("a", "b", 20, -1.0), ("a", "c", 20, None), ("b", "c", 20, None))


def test_rollup_level_distinguishes_null_sector_from_grand_total(report):
    market_caps = [
        ("A", 1, "S", 99),
        ("A", 2, "S", 30),
        ("B", 1, "S", -5),
        ("C", 1, None, 10),
    ]
    companies = [
        make_snapshot(
            *key, sector=sector, industry=sector, marketcapitalization=market_cap
        )
        for *key, sector, market_cap in market_caps
    ]
    assert report("market_cap_rollup", company_info_data=companies) == [
        ("all", None, None, 3, 40, 1.0),
        ("industry", None, None, 1, 10, 0.25),
        ("industry", "S", "S", 2, 30, 0.75),
        ("sector", None, None, 1, 10, 0.25),
        ("sector", "S", None, 2, 30, 0.75),
    ]


def test_tied_upsides_share_rank(report):
    companies = [
        make_ratings_snapshot(
            "A", 1, 1, 2, 1, 0, 0, analysttargetprice=15.0, dividendpershare=1.0
        ),
        make_ratings_snapshot(
            "B", 1, 1, -1, 1, 0, 0, analysttargetprice=15.0, dividendpershare=math.nan
        ),
        make_ratings_snapshot("C", 1, 0, 0, 0, 0, 0, analysttargetprice=5.0),
        make_ratings_snapshot("D", 1, 1, 1, 1, 1, 1, analysttargetprice=0.0),
    ]
    bars = [
        *(make_bar(symbol, 5) for symbol in "ABCD"),
        make_bar("A", 6, 0.0),
        make_bar("A", 4, 99.0),
    ]
    assert report("analyst_target_upside", bars, company_info_data=companies) == [
        ("A", None, 10, 0.5, 0.1, 0.75, 1),
        ("B", None, 10, 0.5, None, None, 1),
        ("C", None, 10, -0.5, None, None, 3),
    ]


def test_rating_changes_skip_unrated_snapshots(report):
    rating_counts = [
        (1, 1, 0, 0, 0),
        (2, 0, 9, 0, 0),
        (9, 0, -1, 0, 0),
        (3, 0, 0, 0, 0),
        (0, 0, 0, 1, 1),
    ]
    companies = [
        make_ratings_snapshot("A", day_number, *ratings)
        for day_number, ratings in enumerate(rating_counts, start=1)
    ]
    assert report("analyst_rating_changes", company_info_data=companies) == [
        ("A", day(4), day(2), 2, 3, "upgrade"),
        ("A", day(5), day(4), 3, -2, "downgrade"),
    ]


def test_valuations_rank_profitable_tickers_within_sector(report):
    pe_ratios = {"A": 10.0, "B": 10.0, "C": 20.0, "D": 40.0, "LOSS": -1.0, "SOLE": 7.0}
    quotes = [
        make_quote(symbol, 2, pe=pe, volume=2) for symbol, pe in pe_ratios.items()
    ] + [make_quote("LOSS", 2, pe=5.0, volume=1)]
    companies = [
        make_snapshot(symbol, 1, sector="T" if symbol == "SOLE" else "S")
        for symbol in pe_ratios
    ]
    actual = report(
        "sector_valuation_ranks", daily_quotes=quotes, company_info_data=companies
    )
    assert [(row[0], *row[4:]) for row in actual] == approx_rows(
        ("A", 15.0, 0.0),
        ("B", 15.0, 0.0),
        ("C", 15.0, 2 / 3),
        ("D", 15.0, 1.0),
        ("SOLE", 7.0, 0.0),
    )


def test_headlines_sort_by_date_then_url_with_null_dates_last(report):
    news = [
        make_article("A", url, day_number)
        for url, day_number in zip("dcbba", (3, 2, 2, 2, 1))
    ]
    news += [make_article("B", "a", 9, time_published=None), make_article("B", "b", 1)]
    assert [row[:3] for row in report("latest_three_headlines", news_data=news)] == [
        *[("A", 1, "d"), ("A", 2, "b"), ("A", 3, "c")],
        *[("B", 1, "b"), ("B", 2, "a")],
    ]


def test_daily_sentiment_uses_latest_version_of_each_article(report):
    labels = ["Bearish", "Somewhat-Bullish", "Neutral", "bullish"]
    sources = ["x", "x", "y", None]
    news = [
        make_article("A", url, 1, label, source=source)
        for url, label, source in zip("abcd", labels, sources)
    ]
    news += [
        make_article("A", "a", 1, "Bullish", date=day(5)),
        make_article("A", "e", 2, None),
    ]
    assert report("daily_news_sentiment", news_data=news) == [
        ("A", day(1), 4, 0, 1, 2, 1, 2, 1.0),
        ("A", day(2), 1, 0, 0, 0, 1, 0, None),
    ]


def test_weekly_sector_sentiment_weights_tickers_equally(report):
    monday = 6
    news = [make_article("A", url, monday + 6, "Bullish") for url in "abc"] + [
        make_article("B", "d", monday, "Somewhat-Bearish")
    ]
    companies = [
        make_snapshot("A", 1, sector="oil"),
        make_snapshot("B", 1, sector="OIL"),
    ]
    assert report(
        "sector_news_sentiment",
        news_data=[*news, make_article("B", "e", 5)],
        company_info_data=companies,
    ) == [
        ("OIL", day(monday - 7), 1, 1, 0, 0, 0.0),
        ("OIL", day(monday), 2, 4, 1, 1, 0.5),
    ]


def test_returns_after_news_use_last_known_price_as_baseline(report):
    news = [
        make_article("A", url, day_number, "Bullish")
        for url, day_number in zip("abcde", (0, 2, 2, 4, 8))
    ]
    bars = [make_bar("A", 1, 4.0), *make_price_bars("A", 6, 6, 6, 6, 2, first=4)]
    assert report("returns_after_news", bars, news_data=news) == approx_rows(
        ("Bullish", 1, 3, 1 / 3, 2 / 3), ("Bullish", 5, 2, -0.5, 0.0)
    )


def test_mart_counts_articles_over_seven_day_rolling_window(report):
    news = [
        make_article("A", "a", 1, "Somewhat-Bullish"),
        make_article("A", "b", 7, "Bearish"),
        make_article("A", "c", 7),
    ]
    companies = [make_snapshot("A", 8, name="Aaa", sector="S", marketcapitalization=5)]
    bars = [make_bar("A", day_number) for day_number in (7, 8, 14)]
    assert report(
        "ticker_daily_mart", bars, news_data=news, company_info_data=companies
    ) == [
        ("A", day(7), 10, None, None, None, 3, 1, 1),
        ("A", day(8), 10, "Aaa", "S", 5, 2, 0, 1),
        ("A", day(14), 10, "Aaa", "S", 5, 0, 0, 0),
    ]


def test_co_mentions_require_two_shared_articles_and_cluster_transitively(report):
    symbols_by_url = {"a": "AB", "b": "ABCD", "c": "BC", "d": "CE", "D": "E"}
    news = [
        make_article(symbol, url, day_number)
        for url in symbols_by_url
        for symbol in symbols_by_url[url]
        for day_number in (1, 2)
    ]
    assert report("co_mentioned_tickers", news_data=news) == approx_rows(
        ("A", "B", 2, 2, 3, 2 / 3), ("B", "C", 2, 3, 3, 0.5)
    )
    assert report("co_mention_clusters", news_data=news) == [
        *zip("ABCDE", "AAADE", [3, 3, 3, 1, 1])
    ]


def test_bar_can_violate_multiple_rules_and_comparisons_skip_nan(report):
    history = [make_bar("A", 1, high=9.0, low=11.0)] * 2 + [
        make_bar("B", 1, high=math.nan),
        make_bar("C", 1, volume=0),
    ]
    assert report(
        "bar_sanity_violations",
        history,
        daily_data=[make_bar(None, None, low=None, volume=-1)],
    ) == [
        ("daily", None, None, "missing_value", 1),
        ("daily", None, None, "negative_volume", 1),
        ("history", "A", day(1), "high_too_low", 2),
        ("history", "A", day(1), "low_too_high", 2),
        ("history", "B", day(1), "bad_price", 1),
    ]


def test_feeds_are_reconciled_only_on_overlapping_dates(report):
    history = [
        make_bar("A", 1),
        make_bar("A", 2),
        make_bar("A", 2, 9.0),
        make_bar("B", 2),
        make_bar("C", 2),
    ]
    daily_bars = [
        make_bar("A", 1, math.nan),
        make_bar("A", 2),
        make_bar("B", 2, 10.5),
        make_bar("D", 2),
    ]
    assert report("reconcile_history_with_daily", history, daily_data=daily_bars) == [
        ("A", day(2), 2, 1, 10, 10, "match"),
        ("B", day(2), 1, 1, 10, 10.5, "differs"),
        ("C", day(2), 1, 0, 10, None, "history_only"),
        ("D", day(2), 0, 1, None, 10, "daily_only"),
    ]


def test_gap_length_counts_trading_days_between_bars(report):
    bars = [make_bar("A", day_number) for day_number in (1, 2, 3, 6, 7, 8)] + [
        make_bar("B", 2),
        make_bar("B", 7, None),
        make_bar(None, 4),
    ]
    assert report("missing_bar_gaps", bars) == [("B", day(3), day(6), 2)]


def test_late_bar_is_lost_only_if_its_key_was_never_loaded(report):
    nightly_bars = [
        (1, make_bar("A", 5)),
        (1, make_bar("A", 7)),
        (1, make_bar("B", 6)),
        (2, make_bar("B", 6)),
        (2, make_bar("C", 7)),
    ]
    incoming_bars = [
        make_incoming_bar(i, *row)
        for i, row in enumerate([*nightly_bars, (2, make_bar("A", None))])
    ]
    assert report(
        "late_bars_report", [make_bar("A", 5)], incoming_bars=incoming_bars
    ) == [
        (0, "A", day(5), day(5), 0, False),
        (3, "B", day(6), day(7), 1, False),
        (4, "C", day(7), day(7), 0, True),
        (5, "A", None, day(7), None, True),
    ]


def test_freshness_baseline_includes_untracked_tickers(report):
    history = [make_bar("A", 1), make_bar("A", None), make_bar(None, 4)]
    tables = {
        "daily_quotes": [make_quote("A", 2)],
        "news_data": [make_article("A", "a", 1, date=None)],
    }
    assert report(
        "ticker_feed_freshness",
        history,
        ticker_universe=[{"symbol": "A"}] * 2,
        **tables,
    ) == [
        ("A", "company_info_data", 0, None, None),
        ("A", "daily_data", 0, None, None),
        ("A", "daily_quotes", 1, day(2), 0),
        ("A", "historical_data", 2, day(1), 3),
        ("A", "news_data", 1, None, None),
    ]


def test_each_integrity_check_counts_its_own_failures(report):
    bars = [make_bar("A", 1)] * 3 + [
        make_bar("a", 1),
        make_bar(None, 1),
        make_bar(None, 1),
    ]
    news = [
        make_article("A", "a", 1, "odd"),
        make_article("A", "a", 3, date=day(2)),
        make_article("B", None, 1, None),
    ]
    assert report(
        "warehouse_integrity_checks",
        bars,
        company_info_data=[make_snapshot("A", 1)] * 2,
        news_data=news,
    ) == [
        ("company_null_key", 1, 0, True),
        ("fact_null_key", 6, 2, False),
        ("fact_repeated_id", 6, 3, False),
        ("fact_without_company", 6, 1, False),
        ("news_null_key", 2, 1, False),
        ("news_published_after_load", 2, 1, False),
        ("news_unknown_label", 2, 1, False),
        ("news_without_company", 2, 1, False),
    ]


def test_feed_coverage_flags_days_with_no_rows(report):
    thursday = 2
    friday = 3
    monday = 6
    tuesday = 7
    wednesday = 8
    daily_bars = [
        make_bar(symbol, day_number)
        for symbol in "AB"
        for day_number in (thursday, wednesday)
    ] + [make_bar("A", tuesday)] * 2
    assert report(
        "daily_feed_coverage", [make_bar("A", friday)], daily_data=daily_bars
    ) == [
        ("daily_data", day(thursday), 2, 2, None, False, False),
        ("daily_data", day(friday), 0, 0, 2, True, False),
        ("daily_data", day(monday), 0, 0, 2, False, True),
        ("daily_data", day(tuesday), 2, 1, 2, True, False),
        ("daily_data", day(wednesday), 2, 2, 1.5, False, False),
        ("historical_data", day(friday), 1, 1, None, False, False),
    ]


def test_news_load_delays_use_first_load_date(report):
    loads = [("a", 4), ("b", 5), ("b", 9), ("c", 7), ("d", 35)]
    news = [
        make_article("A", url, 5, source="Wire", date=day(load_day))
        for url, load_day in loads
    ]
    assert report("news_load_delays", news_data=news) == [("Wire", 4, 1, 1, 0, 30, 30)]


def test_column_profile_distinguishes_nulls_placeholders_and_padding(report):
    actual = report(
        "staging_column_profile",
        [
            make_bar("A ", 1),
            make_bar("None", 1, math.inf),
            make_bar(None, 1, None),
            make_bar("", 1),
        ],
    )
    assert ("historical_data", "symbol", 4, 1, 2, 1) in actual and (
        "historical_data",
        "close",
        4,
        1,
        1,
        0,
    ) in actual


def test_backtest_uses_only_article_versions_loaded_before_rebalance(report):
    january, february, march = 31, 59, 90
    bars = [
        make_bar("A", january, 10.0),
        make_bar("A", february, 20.0),
        make_bar("A", march - 9, 10.0),
        make_bar("GONE", january),
    ]
    bars += [
        make_bar("B", january, 4.0),
        make_bar("B", february, 3.0),
        make_bar("B", march, 6.0),
    ]
    news = [
        make_article("A", "a", 5, "Bullish"),
        make_article("A", "a", 5, "Bearish", date=day(january)),
    ]
    news += [
        make_article("B", "b", january, "Bullish"),
        make_article("B", "c", 40, "Somewhat-Bullish"),
    ]
    assert report("backtest_sentiment_portfolio", bars, news_data=news) == approx_rows(
        (day(january), 1, 1, 0, 200.0, 125.0), (day(february), 1, 1, 1, 400.0, 156.25)
    )


def test_staging_views_include_loaded_rows_and_replace_reloaded_article_id(report):
    payloads = {
        "history_payloads": [
            make_payload(1, make_api_history(A=[make_api_bar(1), make_api_bar(2)]))
        ],
        "news_payloads": [
            make_payload(
                1, make_api_news(A=[make_api_article("a"), make_api_article("b")])
            )
        ],
    }
    assert report(
        "staging_views_follow_loads",
        [make_bar("A", 1)],
        news_data=[make_article("A", "a", 1)],
        **payloads,
    ) == [
        ("stg_company_info_data", 0, 0, 0, 0, None),
        ("stg_daily_data", 0, 0, 0, 0, None),
        ("stg_historical_data", 1, 3, 1, 0, day(2)),
        ("stg_news_data", 1, 2, 2, 1, date(2025, 3, 3)),
    ]


def test_compaction_leaves_one_file_per_month_and_preserves_rows(report):
    nightly_bars = [
        (1, make_bar("A", 1, math.nan)),
        (1, make_bar("A", 40)),
        (2, make_bar("A", 41)),
    ]
    incoming_bars = [make_incoming_bar(i, *row) for i, row in enumerate(nightly_bars)]
    assert report(
        "compact_staging_table",
        [make_bar("A", 1, math.nan), make_bar("A", None)],
        incoming_bars=incoming_bars,
    ) == [
        (None, 1, 1, 1, 1, 1),
        (day(1), 2, 2, 1, 2, 1),
        (day(32), 2, 2, 2, 2, 1),
    ]
