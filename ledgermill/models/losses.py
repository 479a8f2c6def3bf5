"""Predict the probability that a company reports a net loss next year, using logistic regression."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.analytics.companies import lag_by_years
from ledgermill.functions.keys import YEAR_KEY
from ledgermill.plans.financials import company_years
from ledgermill.workspace import checkpointed

# Ratios are bounded with tanh; null features are imputed as 0.
_FEATURE_EXPRESSIONS = (
    "is_loss",
    "return_on_assets",
    "was_loss",
    "earlier_return",
    "double(was_loss IS NULL)",
    "loss_rate",
    "mean_return",
    "tanh(10 * C_IS_EBIT_Margin)",
    "tanh(5 * C_IS_EBITDA_Margin)",
    "double(C_IS_EBIT_Margin IS NULL)",
    "tanh(BS_Equity / size)",
    "tanh(BS_Debt / size)",
    "ln(size)",
)


def build_loss_examples(staging: DataFrame) -> DataFrame:
    """Return each company-year with ``features`` from that and prior years, and the ``next_year_loss`` label if known."""
    columns = [
        "_DI",
        "BS_Passif",
        "BS_Equity",
        "BS_Debt",
        "C_IS_EBIT_Margin",
        "C_IS_EBITDA_Margin",
    ]
    financials = company_years(staging, columns=columns).selectExpr(
        "*",
        "greatest(abs(BS_Passif), 1D) AS size",
        "double(_DI < 0) AS is_loss",
        "tanh(5 * _DI / size) AS return_on_assets",
    )
    cumulative_window = Window.partitionBy("SIREN").orderBy("year")
    with_history = financials.withColumns(
        {
            "was_loss": lag_by_years("is_loss", 1),
            "earlier_return": lag_by_years("return_on_assets", 1),
            "loss_rate": F.avg("is_loss").over(cumulative_window),
            "mean_return": F.avg("return_on_assets").over(cumulative_window),
            "next_year_loss": lag_by_years("_DI", -1) < 0,
        }
    )
    features = F.array(
        *(F.expr(f"coalesce({expr}, 0D)") for expr in _FEATURE_EXPRESSIONS)
    )
    return with_history.select(
        *YEAR_KEY, "next_year_loss", array_to_vector(features).alias("features")
    )


def fit_loss_model(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit the model on the labelled examples. Iteratively reweighted least squares converges in a few passes.

    One all-zero example per class is added, so the fit is defined even if the data contains only one class.
    """
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_FEATURE_EXPRESSIONS)))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double"), zero_vector
    )
    labelled = examples.where("next_year_loss IS NOT NULL").selectExpr(
        "double(next_year_loss) AS label", "features"
    )
    return GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3).fit(
        labelled.union(prior)
    )


def with_loss_probability(
    examples: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Score the output of ``build_loss_examples``, replacing ``features`` with ``loss_probability``."""
    return model.transform(examples).selectExpr(
        *YEAR_KEY, "next_year_loss", "prediction AS loss_probability"
    )


def predict_next_year_loss(
    staging: DataFrame, model_path: str, last_training_year: int = 2020
) -> DataFrame:
    """Fit on the years up to and including ``last_training_year``, save the model, and score all later years.

    The saved model can be loaded with ``GeneralizedLinearRegressionModel.load``.
    """
    examples = checkpointed(build_loss_examples(staging))
    model = fit_loss_model(examples.where(F.col("year") <= last_training_year))
    model.save(model_path)
    return with_loss_probability(
        examples.where(F.col("year") > last_training_year), model
    )
