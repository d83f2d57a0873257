"""Evaluate the models against held-out sales and check their invariants on edge-case data."""

from datetime import date

import numpy as np
import pytest

from tallyhouse.errors import DataQualityError
from tallyhouse.models import queries, recommendations, segments
from tallyhouse.models.demand import forecast_total
from tallyhouse.models.repeat_purchase import predict_repeat_purchase
from tallyhouse.models.segments import RFM_FEATURES, segment_customers
from tallyhouse.reports.queries import customer_rfm_scores
from tallyhouse.session import create_small_df
from tests.support import (
    JAN,
    assert_same_rows,
    read_records,
    collect_tuples,
    run_sql,
    write_tables,
)

OCTOBER = date(2010, 10, 1)
NOVEMBER = date(2010, 11, 1)
DECEMBER = date(2010, 12, 1)
NEW_YEAR = date(2011, 1, 1)


@pytest.fixture(scope="module")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


def enriched_sales(data_dir):
    return run_sql(
        data_dir,
        """
        SELECT f.*, d.invoice_date AS day, c.customer_id IS NOT NULL AS identified, p.product_key IS NOT NULL AS stocked
        FROM stored_facts f
        JOIN stored_dates d USING (date_key)
        LEFT JOIN stored_customers c USING (customer_key)
        LEFT JOIN stored_products p USING (product_key)
        WHERE day <> DATE '1999-01-01'
        """,
    ).to_pandas()


def test_segments_are_compact_and_numbered_by_spending(spark, large_dir):
    customers = queries.customer_segments(spark, large_dir).toPandas()
    log_features = np.log1p(customers[list(RFM_FEATURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.monetary.is_monotonic_increasing
    assert (
        squared_distances[customers.index, customers.segment - 1].sum()
        <= 0.4 * (scaled_features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.9


def test_segments_and_rfm_scores_share_customers_and_features(spark, odd_dir):
    segments_df = queries.customer_segments(spark, odd_dir)
    assert_same_rows(
        segments_df.drop("segment"),
        customer_rfm_scores(spark, odd_dir).select("customer_key", *RFM_FEATURES),
    )


@pytest.mark.parametrize(
    ("spending", "expected"),
    [([0.1, 0.1, 0.1], [1, 1, 1]), ([-5.0, 0.0, 80.0, float("nan")], [1, 1, 2, 1])],
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, spending, expected
):
    rows = [(3, 1, amount) for amount in spending]
    customers_df = create_small_df(
        spark, rows, "recency_days int, frequency int, monetary double"
    )
    assert [
        row.segment
        for row in segment_customers(customers_df).orderBy("monetary").collect()
    ] == expected


def test_repeat_purchase_prediction_meets_auc_threshold(spark, large_dir):
    sales = enriched_sales(large_dir).query("identified")
    predictions = queries.repeat_purchase_prediction(spark, large_dir).toPandas()
    expected_features = (
        sales[sales.day < OCTOBER].groupby("customer_key").day.agg(["max", "nunique"])
    )
    assert set(predictions.iloc[:, :3].itertuples(index=False)) == set(
        expected_features.itertuples()
    )

    repurchased = predictions.customer_key.isin(
        sales[(sales.day >= OCTOBER) & (sales.day < NEW_YEAR)].customer_key
    )
    roc_auc = (
        predictions.probability.rank()[repurchased].mean() - (repurchased.sum() + 1) / 2
    ) / (~repurchased).sum()
    assert predictions.probability.between(0, 1).all()
    assert roc_auc >= 0.7


def test_repeat_purchase_falls_back_to_base_rate_without_both_classes(spark):
    purchase_days_df = create_small_df(
        spark, [(1, JAN)], "customer_key bigint, sale_day date"
    )
    assert collect_tuples(
        predict_repeat_purchase(purchase_days_df, date(2010, 1, 2))
    ) == [(1, JAN, 1, 0.5)]
    assert collect_tuples(
        predict_repeat_purchase(purchase_days_df, date(2012, 1, 1))
    ) == [(1, JAN, 1, 0.2)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_last_month_baseline(spark, sample_data, size):
    sales = enriched_sales(sample_data / size).query("stocked")
    forecast = (
        queries.product_demand_forecast(spark, str(sample_data / size))
        .toPandas()
        .set_index("product_key")
    )

    def sum_units_by_product(start, end):
        units_sold = (
            sales[(sales.day >= start) & (sales.day < end)]
            .groupby("product_key")
            .quantity.sum()
        )
        return units_sold.reindex(forecast.index, fill_value=0)

    actual = sum_units_by_product(DECEMBER, NEW_YEAR)
    assert set(forecast.index) == set(sales[sales.day < DECEMBER].product_key)
    assert (forecast.last_month_units == sum_units_by_product(NOVEMBER, DECEMBER)).all()
    assert (forecast.forecast_units - actual).abs().sum() < (
        forecast.last_month_units - actual
    ).abs().sum()
    assert forecast.forecast_units.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_total_applies_seasonality_with_full_year_of_history():
    assert forecast_total({}) == 0
    assert forecast_total({1: 30, 3: 60, 4: 999}) == 30
    assert forecast_total({1: 30, 12: 50}) == 50
    assert forecast_total({1: 30, 2: 10, 12: 50, 13: 15, 14: 5}) == 100


def recommendations_and_candidates(spark, data_dir):
    """Validate and return each customer's recommendations, along with their candidates sorted by popularity."""
    history = enriched_sales(data_dir).query(
        "identified and stocked and day < @OCTOBER"
    )
    buyer_counts = history.groupby("product_key").customer_key.nunique()
    eligible_products = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )[50:]
    purchases = history.groupby("customer_key").product_key.agg(set)
    candidates = {
        customer: [product for product in eligible_products if product not in purchased]
        for customer, purchased in purchases.items()
    }

    result = (
        queries.product_recommendations(spark, data_dir).toPandas().sort_values("place")
    )
    recommended = result.groupby("customer_key").product_key.agg(list)
    assert (result.place == result.groupby("customer_key").cumcount() + 1).all()
    assert set(recommended.index) == {
        customer for customer, products in candidates.items() if products
    }
    for customer, products in recommended.items():
        assert len(products) == min(10, len(candidates[customer]))
        assert len(products) == len(set(products).intersection(candidates[customer]))
    return recommended, candidates


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    recommended, candidates = recommendations_and_candidates(spark, large_dir)
    holdout_purchases = (
        enriched_sales(large_dir)
        .query("day >= @OCTOBER")
        .groupby("customer_key")
        .product_key.agg(set)
    )

    def count_hits(rankings):
        return sum(
            not holdout_purchases.get(customer, set()).isdisjoint(products[:10])
            for customer, products in rankings.items()
        )

    assert count_hits(recommended) >= 1.2 * count_hits(candidates)


def test_recommends_all_candidates_when_fewer_than_limit(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    purchase_counts = {1: 70, 2: 67, 3: 55, 4: 1}
    data_dir = write_tables(
        tmp_path,
        stored_dates=[(1, JAN)],
        stored_customers=[(key, "same id", None, None) for key in purchase_counts],
        stored_products=[(key, None, None, None) for key in range(70)],
        stored_facts=[
            (1, key, product, 1, 1.0)
            for key, count in purchase_counts.items()
            for product in range(count)
        ],
    )
    recommended, _ = recommendations_and_candidates(spark, data_dir)
    assert recommended.map(len).to_dict() == {2: 3, 3: 10, 4: 10}


@pytest.mark.parametrize(
    ("query", "cutoff"),
    [
        (queries.repeat_purchase_prediction, OCTOBER),
        (queries.product_demand_forecast, DECEMBER),
        (queries.product_recommendations, OCTOBER),
    ],
)
def test_models_have_no_data_leakage_past_cutoff(
    spark, sample_data, tmp_path, query, cutoff
):
    source_dir = sample_data / "sf0.001"
    table_names = (
        "stored_dates",
        "stored_customers",
        "stored_products",
        "stored_facts",
    )
    tables = {
        name: [tuple(row.values()) for row in read_records(source_dir, name)]
        for name in table_names
    }
    future_date_keys = {key for key, day in tables["stored_dates"] if day >= cutoff}
    tables["stored_facts"] = [
        fact for fact in tables["stored_facts"] if fact[0] not in future_date_keys
    ]
    assert_same_rows(
        query(spark, write_tables(tmp_path, **tables)), query(spark, str(source_dir))
    )


def test_predictions_stay_in_range_on_edge_case_data(spark, odd_dir):
    assert (
        queries.repeat_purchase_prediction(spark, odd_dir)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )
    assert (
        queries.product_demand_forecast(spark, odd_dir)
        .toPandas()
        .forecast_units.between(0, 1e6)
        .all()
    )


def test_segmentation_raises_when_not_converged(spark, sample_data, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    with pytest.raises(DataQualityError, match="not settled"):
        queries.customer_segments(spark, str(sample_data / "sf0.01"))
