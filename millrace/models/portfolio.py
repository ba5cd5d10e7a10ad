"""Models that predict offer eligibility and expected price for the portfolio feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.datasets import read_dataset
from millrace.models.effects import (
    SCORE_COLUMN,
    EffectModel,
    log_odds_correction,
    median_correction,
    log_odds_to_probability,
    train_effects,
)
from millrace.models.metrics import area_under_roc, median_log_error
from millrace.operators.joins import join_lookup
from millrace.operators.skew import with_unit_weight
from millrace.plans.portfolio.commercial import with_segment_and_category
from millrace.plans.portfolio.current import KEY, split_into_deliveries
from millrace.run import JobReport, report
from millrace.storage.folder import Folder
from millrace.storage.scratch import materialize, materialize_temporarily
from millrace.storage.warehouse import Warehouse

TRAINING_CUTOFF = "2025-06-15"
ELIGIBILITY_FACTORS = (["segment"], ["segment", "category"], ["vendor_id"], list(KEY))
PRICE_FACTORS = (
    ["currency"],
    ["category"],
    ["material_code"],
    ["currency"],
    ["vendor_id"],
)


def _build_eligibility_features(
    updates: DataFrame, customers: DataFrame, materials: DataFrame
) -> DataFrame:
    distinct_df = updates.select("update_id", *KEY, "is_eligible").distinct()
    return with_segment_and_category(distinct_df, updates, customers, materials)


def train_eligibility_model(
    updates: DataFrame, customers: DataFrame, materials: DataFrame, model_dir: Folder
) -> None:
    """Fit the log odds of eligibility on the labeled updates and save the model."""
    labeled_df = _build_eligibility_features(
        updates.filter(F.isnotnull("is_eligible")), customers, materials
    )
    correction = log_odds_correction(F.col("is_eligible"))
    with materialize_temporarily(labeled_df) as train_df:
        train_effects(train_df, ELIGIBILITY_FACTORS, correction, model_dir)


def score_eligibility(
    updates: DataFrame, customers: DataFrame, materials: DataFrame, model_dir: Folder
) -> DataFrame:
    """Predict the eligibility ``probability`` of each distinct update using a saved model."""
    features_df = materialize(
        _build_eligibility_features(updates, customers, materials)
    )
    scored_df = EffectModel.load(model_dir).score(features_df)
    return scored_df.select(
        "update_id",
        "is_eligible",
        log_odds_to_probability(F.col(SCORE_COLUMN)).alias("probability"),
    )


def _build_price_features(updates: DataFrame, materials: DataFrame) -> DataFrame:
    projected_df = updates.select(
        "update_id", "material_code", "vendor_id", "currency", "price"
    )
    return join_lookup(
        projected_df.distinct(),
        materials,
        "material_code",
        ["category"],
        with_unit_weight(updates),
    )


def train_price_model(
    updates: DataFrame, materials: DataFrame, model_dir: Folder
) -> None:
    """Fit log prices on the updates with a positive price and save the model.

    In log space, an exchange rate is just another additive effect. Currency is fitted twice because
    the first fit confounds exchange rates with the product mix sold in each currency.
    """
    priced_df = _build_price_features(updates.filter(F.col("price") > 0), materials)
    correction = median_correction(F.log("price"))
    with materialize_temporarily(priced_df) as train_df:
        train_effects(train_df, PRICE_FACTORS, correction, model_dir)


def score_prices(
    updates: DataFrame, materials: DataFrame, model_dir: Folder
) -> DataFrame:
    """Predict the ``expected_price`` of each distinct update, in its currency, using a saved model."""
    scored_df = EffectModel.load(model_dir).score(
        materialize(_build_price_features(updates, materials))
    )
    return scored_df.select(
        "update_id", "price", F.exp(SCORE_COLUMN).alias("expected_price"), "currency"
    )


def report_price_errors(scored_df: DataFrame, model_dir: Folder) -> JobReport:
    """Report the median log error of the model and of a per-currency median price baseline.

    The baseline reuses the model's intercept (the overall median) and its first factor (the
    per-currency offsets from that median).
    """
    model = EffectModel.load(model_dir)
    baseline = EffectModel(
        model.intercept, [model.effects[0].filter(F.isnotnull("currency"))]
    )
    errors_df = baseline.score(scored_df).agg(
        median_log_error(F.col("expected_price"), F.col("price")).alias("model_error"),
        median_log_error(F.exp(SCORE_COLUMN), F.col("price")).alias("baseline_error"),
    )
    return report(model_dir.name, measures=errors_df.first().asDict())


def report_eligibility_auc(scored_df: DataFrame, model_dir: Folder) -> JobReport:
    """Report the ROC AUC over the scored rows that have a label."""
    auc = area_under_roc(scored_df, "is_eligible", "probability")
    return report(model_dir.name, measures={"area_under_roc": auc})


def eligibility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the updates before the cutoff, then predict eligibility for the later ones."""
    train_df, test_df = split_into_deliveries(
        read_dataset(spark, data_dir, "portfolio_feed"), TRAINING_CUTOFF
    )
    customers = read_dataset(spark, data_dir, "customer_master")
    materials = read_dataset(spark, data_dir, "material_catalog")
    warehouse = Warehouse.scratch(spark)
    model_dir = warehouse.root / "eligibility_model"
    scores_table = warehouse.table("eligibility_scores")
    train_eligibility_model(train_df, customers, materials, model_dir)
    scores_table.overwrite(score_eligibility(test_df, customers, materials, model_dir))
    report_eligibility_auc(scores_table.read(), model_dir)
    return scores_table.read()


def price_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the updates before the cutoff, then predict expected prices for the later ones."""
    train_df, test_df = split_into_deliveries(
        read_dataset(spark, data_dir, "portfolio_feed"), TRAINING_CUTOFF
    )
    materials = read_dataset(spark, data_dir, "material_catalog")
    warehouse = Warehouse.scratch(spark)
    model_dir = warehouse.root / "price_model"
    scores_table = warehouse.table("expected_prices")
    train_price_model(train_df, materials, model_dir)
    scores_table.overwrite(score_prices(test_df, materials, model_dir))
    report_price_errors(scores_table.read(), model_dir)
    return scores_table.read().drop("currency")
