"""Tests for the portfolio models, evaluated on held-out updates."""

import math
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from millrace.frames import create_small_frame
from millrace.models import portfolio
from millrace.models.portfolio import (
    TRAINING_CUTOFF,
    eligibility_model,
    price_imputation_model,
)
from tests.awkward_tables import write_tables
from tests.support import row_multiset, run_sql, scale_dir, make_input_df

RECENT_FEED_SQL = f"FROM portfolio_feed WHERE received_at >= '{TRAINING_CUTOFF}'"
BASELINE_ERROR_SQL = f"""
WITH past AS (SELECT DISTINCT * FROM portfolio_feed
              WHERE received_at < '{TRAINING_CUTOFF}' AND price > 0)
SELECT median(abs(ln(coalesce(usual, (SELECT median(price) FROM past)) / price)))
FROM (SELECT DISTINCT * {RECENT_FEED_SQL} AND price > 0)
LEFT JOIN (SELECT currency, median(price) AS usual FROM past GROUP BY 1) USING (currency)
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_eligibility_model_meets_auc_threshold(spark, scale):
    predictions = eligibility_model(spark, scale_dir(scale)).collect()
    positive_scores, negative_scores = (
        np.array([r.probability for r in predictions if r.is_eligible is label])
        for label in (True, False)
    )
    assert np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2 >= 0.8


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_price_model_error_is_at_most_half_of_currency_median_baseline(spark, scale):
    predictions = (
        price_imputation_model(spark, scale_dir(scale)).filter("price > 0").collect()
    )
    median_log_error = np.median(
        [abs(math.log(row.expected_price / float(row.price))) for row in predictions]
    )
    assert (
        median_log_error
        <= 0.5 * run_sql(scale_dir(scale), BASELINE_ERROR_SQL)[0][0].as_py()
    )


@pytest.mark.parametrize(
    ("model", "neutral"), [(eligibility_model, 0.5), (price_imputation_model, 1)]
)
def test_model_predicts_neutral_value_without_training_data(
    spark, tmp_path, model, neutral
):
    feed = [{"update_id": 1, "received_at": datetime(2025, 6, 20)}]
    assert row_multiset(
        model(spark, write_tables(tmp_path, {"portfolio_feed": feed}))
    ) == {(1, None, neutral): 1}


def test_auc_counts_ties_as_half(spark, warehouse):
    data = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 1.0)]
    predictions_df = create_small_frame(
        spark, data, "is_eligible boolean, probability double"
    )
    for data, expected_auc in (
        (predictions_df, 3.5 / 4),
        (predictions_df.filter("is_eligible"), None),
    ):
        result = portfolio.report_eligibility_auc(data, warehouse.root)
        assert result.measures == {"area_under_roc": expected_auc}


def test_price_report_compares_model_with_currency_median_baseline(spark, warehouse):
    def make_updates_df(*prices):
        rows = [
            {
                "update_id": n,
                "material_code": str(n),
                "currency": "USD",
                "price": Decimal(price),
            }
            for n, price in enumerate(prices)
        ]
        return make_input_df(spark, "portfolio_feed", *rows)

    materials_df = make_input_df(spark, "material_catalog")
    model_dir = warehouse.root / "prices"
    portfolio.train_price_model(make_updates_df(1, 10, 100), materials_df, model_dir)
    predictions_df = portfolio.score_prices(
        make_updates_df(2, 20, 200), materials_df, model_dir
    )
    expected = {"model_error": math.log(2), "baseline_error": math.log(5)}
    assert portfolio.report_price_errors(
        predictions_df, model_dir
    ).measures == pytest.approx(expected)
