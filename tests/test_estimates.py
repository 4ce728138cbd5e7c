"""Tests for approximate algorithms and ML models, evaluated against exact results or held-out data."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapehouse.analytics import market, mentions, news
from tapehouse.functions.sentiment import LABELS
from tapehouse.learning import anomalies, direction, structure, text, volatility
from tapehouse.learning.saved_models import load_model
from tapehouse.models.series import read_prices
from tapehouse.schemas import COMPANY_INFO_DATA, HISTORICAL_DATA, NEWS_DATA
from tapehouse.sources.tables import read_table
from tests.samples import make_bar, day, make_snapshot, make_article
from tests.support import (
    assert_same_rows,
    compute_exact_pagerank,
    create_df,
    create_df_from_tuples,
    run_sql_definition,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def sample_export(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module", params=["sample_export", "messy_export"])
def export(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def returns(export) -> pd.DataFrame:
    """Return the exact daily returns, pivoted to one row per date and one column per symbol."""
    returns_pdf = run_sql_definition("price_returns", export).to_pandas()
    return returns_pdf.pivot(index="date", columns="symbol", values="daily_return")


def test_reach_estimates_are_within_tolerance_after_incremental_appends(
    spark, warehouse, export
):
    news_df = read_table(spark, export, NEWS_DATA)
    is_before_cutoff = F.coalesce(F.col("date") < date(2024, 6, 15), F.lit(False))
    for batch_df in (news_df.where(is_before_cutoff), news_df.where(~is_before_cutoff)):
        news.append_reach_sketches(warehouse, batch_df)

    news_pdf = news_df.toPandas().dropna(subset=["source", "time_published"])
    monthly_groups = news_pdf.groupby(
        [
            "source",
            news_pdf.time_published.map(lambda published: published.replace(day=1)),
        ]
    )
    groups = {key: group for key, group in monthly_groups} | {
        (name, None): group for name, group in news_pdf.groupby("source")
    }
    actual = news.reach(warehouse).collect()
    assert len(actual) == len(groups)
    for source, month, row_count, *estimates in actual:
        group = groups[source, month]
        assert row_count == len(group)
        assert estimates == pytest.approx(
            [group.url.nunique(), group.symbol.nunique()], rel=0.05, abs=2
        )


def test_return_quantiles_are_within_rank_error(spark, export, returns):
    actual = market.approx_return_quantiles(spark, export).collect()
    assert len(actual) == len(returns)
    for row in actual:
        sorted_returns = sorted(returns.loc[row.date].dropna())
        assert row.symbols == len(sorted_returns)
        for name, quantile in market.RETURN_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * len(sorted_returns)), 1)
            max_rank = min(
                math.ceil((quantile + 0.002) * len(sorted_returns)) + 1,
                len(sorted_returns),
            )
            assert (
                sorted_returns[min_rank - 1]
                <= row[name]
                <= sorted_returns[max_rank - 1]
            )


def test_similar_stocks_have_exact_correlations_and_near_optimal_peers(
    spark, export, returns
):
    price_dates = sorted(set(run_sql_definition("prices", export)["date"].to_pylist()))
    recent_returns = returns.reindex(price_dates[-120:])
    correlations = (
        recent_returns.loc[
            :, (recent_returns.count() >= 60) & (recent_returns.nunique() > 1)
        ]
        .fillna(0)
        .corr()
    )
    result_pdf = structure.approx_similar_stocks(spark, export).toPandas()
    assert sorted(result_pdf.symbol) == sorted([*correlations.index] * 5)
    assert not (result_pdf.symbol == result_pdf.peer).any()
    assert list(result_pdf.correlation) == pytest.approx(
        [correlations.at[pair] for pair in zip(result_pdf.symbol, result_pdf.peer)]
    )
    assert (
        result_pdf.correlation.mean()
        >= np.sort(correlations.to_numpy())[:, -6:-1].mean() - 0.04
    )


def test_centrality_matches_exact_pagerank(spark, export):
    mentions_pdf = run_sql_definition("mentions", export).to_pandas()
    pairs_pdf = mentions_pdf.merge(mentions_pdf, on="url")
    cooccurrences = pd.crosstab(pairs_pdf.symbol_x, pairs_pdf.symbol_y)
    weights = cooccurrences.to_numpy() * (1 - np.eye(len(cooccurrences)))

    result_pdf = (
        mentions.ticker_news_centrality(spark, export)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert list(result_pdf.index) == list(cooccurrences.index)
    assert list(result_pdf.neighbours) == list((weights > 0).sum(axis=0))
    assert list(result_pdf.score) == pytest.approx(
        compute_exact_pagerank(weights), rel=1e-3
    )
    assert result_pdf.score.sum() == pytest.approx(1)


def test_sector_factors_match_leading_eigenvectors(spark, export, returns):
    companies_pdf = (
        read_table(spark, export, COMPANY_INFO_DATA)
        .select("symbol", "date", "sector")
        .dropna()
        .toPandas()
    )
    sector_by_symbol = (
        companies_pdf.sort_values(["date", "sector"])
        .groupby("symbol")
        .sector.last()
        .str.upper()
    )
    sector_returns = (
        returns.T.groupby(sector_by_symbol).mean().T.dropna(how="all").fillna(0)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(sector_returns.cov())

    result_pdf = structure.sector_return_factors(spark, export).toPandas()
    assert len(result_pdf) == min(3, len(sector_returns.columns)) * len(
        sector_returns.columns
    )
    for rank, component in result_pdf.set_index("sector").groupby("component"):
        expected_loadings = eigenvectors[:, -rank] * np.sign(
            max(eigenvectors[:, -rank], key=abs)
        )
        assert list(component.loading[sector_returns.columns]) == pytest.approx(
            expected_loadings
        )
        assert component.explained_share.iloc[0] == pytest.approx(
            eigenvalues[-rank] / eigenvalues.sum()
        )


def test_risk_clusters_are_compact_and_ordered_by_volatility(spark, export, returns):
    result_pdf = (
        structure.stock_risk_clusters(spark, export)
        .toPandas()
        .sort_values("symbol", ignore_index=True)
    )
    features = result_pdf[["mean_return", "volatility"]]
    assert features.to_numpy() == pytest.approx(
        returns.loc[:, returns.count() >= 60].agg(["mean", "std"]).T.to_numpy()
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(result_pdf.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(min(5, len(result_pdf))))
    assert centroids.volatility.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.98
    assert (
        squared_distances[result_pdf.index, result_pdf.cluster].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("volatilities", "clusters"), [([0.1] * 3, [0, 0, 0]), ([0.3, 0.1, 0.3], [1, 0, 1])]
)
def test_cluster_count_is_capped_at_distinct_profile_count(
    spark, volatilities, clusters
):
    rows = [(f"T{i}", 0.0, value) for i, value in enumerate(volatilities)]
    result_df = structure.cluster_risk_profiles(
        create_df_from_tuples(
            spark, "symbol string, mean_return double, volatility double", rows
        )
    )
    assert [
        cluster for _, cluster in to_sorted_tuples(result_df, "symbol", "cluster")
    ] == clusters


def test_sentiment_model_beats_majority_baseline_and_can_be_reloaded(
    spark, warehouse, sample_export
):
    predictions_pdf = text.news_sentiment_classifier(
        spark, sample_export, target=warehouse.root
    ).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="label")
    assert (
        predictions_pdf.url.is_unique
        and predictions_pdf.predicted_label.isin(LABELS).all()
    )
    baseline_accuracy = labelled_pdf.label.value_counts(normalize=True).max()
    assert (
        labelled_pdf.label == labelled_pdf.predicted_label
    ).mean() >= baseline_accuracy + 0.15

    news_df = read_table(spark, sample_export, NEWS_DATA)
    uppercase_df = news_df.select(
        "url", F.upper("title").alias("title"), F.upper("summary").alias("summary")
    )
    relabelled = to_sorted_tuples(
        text.label_articles(warehouse, uppercase_df), "url", "predicted_label"
    )
    assert set(zip(predictions_pdf.url, predictions_pdf.predicted_label)) <= set(
        relabelled
    )


def test_sentiment_training_excludes_future_labels(spark, warehouse):
    train_rows = [
        make_article("A", "1", 1, "Bullish", title="soars"),
        make_article(None, "2", 1, "Bearish", summary="slumps"),
    ]
    invalid_rows = [
        make_article("A", "3", 1, "bearish", title="soars soars"),
        make_article("A", None, 9, title="soars"),
    ]
    test_rows = [
        make_article(symbol, "4", 9, "Bearish", title="SOARS") for symbol in "AB"
    ] + [make_article("A", "5", 9, "None")]
    actual = to_sorted_tuples(
        text.train_sentiment_model(
            warehouse,
            create_df(spark, NEWS_DATA, train_rows + invalid_rows + test_rows),
            day(9),
        )
    )
    assert actual in (
        [("4", "Bearish", "Bullish"), ("5", None, prediction)]
        for prediction in ("Bearish", "Bullish")
    )


def test_sector_model_beats_majority_baseline(spark, sample_export):
    labelled_pdf = (
        text.company_sector_classifier(spark, sample_export)
        .toPandas()
        .dropna(subset="sector")
    )
    assert (
        labelled_pdf.sector == labelled_pdf.predicted_sector
    ).mean() >= labelled_pdf.sector.value_counts(normalize=True).max() + 0.3


def test_sector_training_excludes_held_out_labels(spark):
    # Only 'C' falls in the holdout set, which is selected by the first digit of the symbol's MD5 hash.
    companies = [
        ("A", "oil", "ENERGY"),
        ("B", "loans", "FINANCE"),
        ("C", "Oil oil", "RETAIL"),
        ("D", "LOANS", None),
    ]
    rows = [
        make_snapshot(symbol, 1, description=description, sector=sector)
        for symbol, description, sector in companies
    ]
    predictions_df = text.predict_sectors(create_df(spark, COMPANY_INFO_DATA, rows))
    assert to_sorted_tuples(predictions_df) == [
        ("C", "RETAIL", "ENERGY"),
        ("D", None, "FINANCE"),
    ]


def test_sector_model_supports_high_cardinality_labels(spark):
    sector_names = {
        i: "".join(chr(97 + int(digit)) for digit in str(i)) for i in range(2_000)
    }
    rows = [
        make_snapshot(f"T{i}", 1, description=f"makes {sector}", sector=sector)
        for i, sector in sector_names.items()
    ]
    rows += [
        make_snapshot(f"U{i}", 1, description=sector.upper())
        for i, sector in sector_names.items()
    ]
    predictions = dict(
        to_sorted_tuples(
            text.predict_sectors(create_df(spark, COMPANY_INFO_DATA, rows)),
            "symbol",
            "predicted_sector",
        )
    )
    train_ids = [i for i in sector_names if f"T{i}" not in predictions]
    assert len(train_ids) > 1_400 and all(
        predictions[f"U{i}"] == sector_names[i] for i in train_ids
    )
    assert set(predictions.values()) == {sector_names[i] for i in train_ids}


@pytest.mark.parametrize("count", [1, 3, 90])
def test_fit_forecast_handles_small_training_sets(spark, count):
    rows = [(0.01 * i, 0.02 * i, 0.02, 0.04 * i) for i in range(1, count + 1)]
    schema = ", ".join(
        f"{name} double" for name in (*volatility.PREDICTORS, "actual_volatility")
    )
    examples_df = create_df_from_tuples(spark, schema, rows)
    actual = to_sorted_tuples(examples_df.select(volatility.fit_forecast(examples_df)))
    assert [forecast for (forecast,) in actual] == pytest.approx(
        [row[-1] for row in rows], rel=0.01
    )


def test_past_and_actual_volatility_match_rolling_stddev(spark, export, returns):
    result_pdf = (
        volatility.volatility_forecast(spark, export)
        .toPandas()
        .set_index(["symbol", "date"])
        .sort_index()
    )
    rolling_std = pd.concat(
        {
            symbol: symbol_returns.dropna().rolling(20).std()
            for symbol, symbol_returns in returns.items()
        },
        names=["symbol"],
    )
    volatility_pdf = pd.DataFrame(
        {
            "past_volatility": rolling_std,
            "actual_volatility": rolling_std.groupby("symbol").shift(-20),
        }
    ).dropna()
    expected_pdf = volatility_pdf[
        volatility_pdf.index.get_level_values("date") >= date(2024, 10, 1)
    ]
    pd.testing.assert_frame_equal(result_pdf[volatility_pdf.columns], expected_pdf)
    assert result_pdf.predicted_volatility.between(0, math.inf, inclusive="left").all()


def test_volatility_forecast_beats_persistence_baseline(spark, sample_export):
    result_pdf = (
        volatility.volatility_forecast(spark, sample_export)
        .drop("symbol", "date")
        .toPandas()
    )
    mae = result_pdf.sub(result_pdf.actual_volatility, axis=0).abs().mean(skipna=False)
    assert mae.predicted_volatility < mae.past_volatility


def test_volatility_forecast_has_no_lookahead_bias(spark, data_root):
    prices_df = read_prices(spark, str(data_root / "sf0.001"))
    is_after_cutoff = F.col("date") > date(2024, 11, 25)
    perturbed_df = prices_df.withColumn(
        "price",
        F.col("price") * F.when(is_after_cutoff, F.dayofweek("date")).otherwise(1),
    )
    forecasts = [
        volatility.backtest_forecast(df, date(2024, 11, 20))
        for df in (prices_df, perturbed_df)
    ]
    assert not forecasts[0].where("predicted_volatility <> past_volatility").isEmpty()
    assert_same_rows(
        *[df.where(~is_after_cutoff).drop("actual_volatility") for df in forecasts]
    )


def test_direction_features_have_no_lookahead_bias(spark, messy_export):
    tables = [
        read_table(spark, messy_export, spec) for spec in (COMPANY_INFO_DATA, NEWS_DATA)
    ]
    inputs = [read_prices(spark, messy_export), *tables]
    is_within_cutoff = F.col("date") <= date(2024, 10, 15)
    point_in_time_df = direction.build_direction_examples(
        *[df.where(is_within_cutoff) for df in inputs]
    )
    retrospective_df = direction.build_direction_examples(*inputs).where(
        is_within_cutoff
    )
    assert_same_rows(
        *[
            df.select("symbol", "date", *direction.FEATURES)
            for df in (point_in_time_df, retrospective_df)
        ]
    )


def test_direction_model_learns_news_sentiment_signal(spark):
    rng = random.Random(3)
    price = 100.0
    prices = []
    articles = []
    for day_number in range(400):
        label = rng.choice(["Bullish", "Bearish"])
        prices.append(("AAA", day(day_number), price))
        articles.append(make_article("AAA", str(day_number), day_number, label))
        price *= 1.01 if label == "Bullish" else 0.99
    examples_df = direction.build_direction_examples(
        create_df_from_tuples(spark, "symbol string, date date, price double", prices),
        create_df(spark, COMPANY_INFO_DATA, []),
        create_df(spark, NEWS_DATA, articles),
    )
    model = direction.fit_direction_model(
        examples_df.where(F.col("day_after") < day(300))
    )
    metrics_df = direction.evaluate_predictions(
        direction.predict_direction(examples_df.where(F.col("date") >= day(300)), model)
    )
    assert min(to_sorted_tuples(metrics_df, "accuracy")) >= (0.95,)


def test_isolated_weekend_price_does_not_affect_examples_for_other_tickers(spark):
    weekdays = [
        day(day_number) for day_number in range(40) if day(day_number).weekday() < 5
    ]
    prices = [
        (f"T{ticker}", date, 10.0 + (ticker * date.day) % 7)
        for ticker in range(30)
        for date in weekdays
    ]
    other_inputs = create_df(spark, COMPANY_INFO_DATA, []), create_df(
        spark, NEWS_DATA, [make_article("T1", "a", 18, "Bullish")]
    )
    with_weekend_df = create_df_from_tuples(
        spark,
        "symbol string, date date, price double",
        [*prices, ("STRAY", day(18), 1.0)],
    )
    price_dfs = with_weekend_df, with_weekend_df.where("symbol <> 'STRAY'")
    assert_same_rows(
        *[direction.build_direction_examples(df, *other_inputs) for df in price_dfs]
    )


def test_evaluate_predictions_ignores_null_outcomes(spark):
    schema = "date date, has_news_signal boolean, probability_up double, predicted_up boolean, actual_up boolean"
    rows = [
        (day(day_number), True, 0.75, True, outcome)
        for day_number, outcome in enumerate([True, False, None], start=1)
    ]
    assert to_sorted_tuples(
        direction.evaluate_predictions(create_df_from_tuples(spark, schema, rows))
    ) == [(day(1), True, 2, 0.5, 0.5, 0.3125)]


def test_direction_model_beats_baseline_on_news_days_and_is_saved(
    spark, warehouse, sample_export
):
    predictions_pdf = direction.next_day_direction_model(
        spark, sample_export, target=warehouse.root
    ).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="actual_up")
    assert predictions_pdf.probability_up.between(0, 1).all()
    assert (
        (labelled_pdf.probability_up - labelled_pdf.actual_up.astype(float)) ** 2
    ).mean() < 0.255
    news_days_pdf = labelled_pdf[labelled_pdf.has_news_signal]
    assert (
        news_days_pdf.predicted_up == news_days_pdf.actual_up
    ).mean() > news_days_pdf.actual_up.value_counts(True).max()
    assert load_model(warehouse, direction.DIRECTION_MODEL).stages[
        -1
    ].numFeatures == len(direction.FEATURES)


def test_only_unexplained_spikes_are_flagged_as_anomalies(spark):
    rng, bars = random.Random(5), []
    market_returns = {day_number: rng.gauss(0, 0.01) for day_number in range(100)} | {
        70: -0.1
    }
    idiosyncratic_jumps = {("T1", 80): 0.05, ("T2", 85): 0.05}
    for symbol in (f"T{i}" for i in range(40)):
        price = 100.0
        for day_number, market_return in market_returns.items():
            price *= math.exp(
                market_return
                + rng.uniform(-0.005, 0.005)
                + idiosyncratic_jumps.get((symbol, day_number), 0)
            )
            volume = (
                9_000 if (symbol, day_number) == ("T3", 90) else rng.randint(900, 1_100)
            )
            bars.append(make_bar(symbol, day_number, price, volume=volume))
    bars += [
        *bars[:300],
        make_bar("T4", 75, math.nan),
        make_bar("T5", 75, 0.0),
        make_bar(None, 75, 1e9),
        make_bar("T6", None, 1e9),
    ]
    news_df = create_df(
        spark,
        NEWS_DATA,
        [make_article("T2", "a", 84), make_article("T1", "b", 80, time_published=None)],
    )
    anomalies_df = anomalies.detect_unexplained_anomalies(
        create_df(spark, HISTORICAL_DATA, bars), news_df
    )
    assert to_sorted_tuples(anomalies_df, "symbol", "date", "kind") == [
        ("T1", day(80), "price"),
        ("T3", day(90), "volume"),
    ]


def test_only_price_jump_with_routine_news_volume_is_flagged_after_isolated_weekend_bar(
    spark,
):
    rng, saturday, monday = random.Random(6), 123, 125
    bars = [make_bar("STRAY", saturday)]
    for symbol in (f"T{i}" for i in range(30)):
        price = 100.0
        for day_number in (
            day_number for day_number in range(140) if day(day_number).weekday() < 5
        ):
            price *= math.exp(
                rng.uniform(-0.005, 0.005)
                + 0.3 * (day_number == monday and symbol in ("T0", "T1"))
            )
            bars.append(make_bar(symbol, day_number, price))
    articles = [
        make_article(symbol, f"{day_number}{suffix}", day_number)
        for symbol in ("T0", "T1")
        for day_number in range(140)
        for suffix in "ab"
    ]
    articles += [make_article("T1", f"scoop{i}", monday) for i in range(6)]
    anomalies_df = anomalies.detect_unexplained_anomalies(
        create_df(spark, HISTORICAL_DATA, bars), create_df(spark, NEWS_DATA, articles)
    )
    assert to_sorted_tuples(anomalies_df, "symbol", "date", "kind") == [
        ("T0", day(monday), "price")
    ]
