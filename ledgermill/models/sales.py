"""Estimate sales from the balance sheet for filings that have no income statement.

The model is a ridge regression of log(sales / balance-sheet total) on balance-sheet composition, period
length and sector. No income-statement account is used as a feature.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.amounts import staged_name
from ledgermill.functions.keys import PERIOD_KEY, calendar_year, sector
from ledgermill.plans.financials import select_best_filings
from ledgermill.workspace import checkpointed

# Balance-sheet accounts that correlate with sales: receivables, payables, inventory, equipment, cash and equity.
INPUT_ACCOUNTS = (
    "BX",
    "BZ",
    "CH",
    "DX",
    "DY",
    "EA",
    "BL",
    "BT",
    "AR",
    "AT",
    "CF",
    "DI",
    "DL",
)

_SECTOR_BUCKETS = 256
_MAX_LOG_TURNOVER = 10.0


def select_balance_sheets(staging: DataFrame) -> DataFrame:
    """Select the model inputs and sales of the authoritative filings with a positive balance-sheet total."""
    filings = select_best_filings(
        staging, ["FL", "EE", *INPUT_ACCOUNTS], ["code_activite", "duree_exercice"]
    )
    return filings.where("amt_ee > 0")


def _with_features(filings: DataFrame) -> DataFrame:
    shares = f"transform(array({', '.join(map(staged_name, INPUT_ACCOUNTS))}), amount -> abs(amount) / amt_ee)"
    months = "try_cast(duree_exercice AS INT)"
    numeric_features = f"""concat(
        array(ln(amt_ee), if({months} BETWEEN 1 AND 24, ln({months} / 12), 0D)),
        transform({shares}, share -> if(share > 0, 1D, 0D)),
        transform({shares}, share -> if(share > 0, ln(least(greatest(share, 1e-4D), 10D)), 0D)))"""
    inputs = filings.withColumns(
        {"measures": array_to_vector(F.expr(numeric_features)), "sector": sector()}
    )
    inputs = FeatureHasher(
        inputCols=["sector"], outputCol="sectors", numFeatures=_SECTOR_BUCKETS
    ).transform(inputs)
    inputs = inputs.withMetadata(
        "measures", {"ml_attr": {"num_attrs": 2 + 2 * len(INPUT_ACCOUNTS)}}
    )
    return VectorAssembler(
        inputCols=["measures", "sectors"], outputCol="features"
    ).transform(inputs)


def fit_sales_model(filings: DataFrame) -> LinearRegressionModel:
    """Fit the model on the rows from ``select_balance_sheets`` that report positive sales.

    A prior row with near-zero weight makes the estimate default to the balance-sheet total without training data.
    """
    prior = filings.sparkSession.sql(
        "SELECT 1D AS amt_ee, 1D AS amt_fl, 1e-6D AS weight"
    )
    examples = (
        filings.where("amt_fl > 0")
        .withColumn("weight", F.lit(1.0))
        .unionByName(prior, allowMissingColumns=True)
    )
    labelled = _with_features(examples).selectExpr(
        "features", "ln(amt_fl) - ln(amt_ee) AS label", "weight"
    )
    return LinearRegression(regParam=0.001, solver="normal", weightCol="weight").fit(
        labelled
    )


def with_estimated_sales(filings: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``estimated_sales``, in currency units, to the output of ``select_balance_sheets``."""
    log_turnover = F.least(
        F.greatest("prediction", F.lit(-_MAX_LOG_TURNOVER)), F.lit(_MAX_LOG_TURNOVER)
    )
    scored = model.transform(_with_features(filings))
    return scored.select(
        *filings.columns,
        (F.col("amt_ee") * F.exp(log_turnover)).alias("estimated_sales"),
    )


def estimate_missing_sales(
    staging: DataFrame, model_path: str, first_test_year: int = 2022
) -> DataFrame:
    """Fit on filings that close before ``first_test_year``, save the model, and estimate sales.

    ``role`` is ``missing`` for a filing with no reported sales, or ``test`` for a held-out filing whose known sales
    can be used to evaluate the estimates. The saved model can be loaded with ``LinearRegressionModel.load``.
    """
    filings = checkpointed(select_balance_sheets(staging))
    is_holdout = calendar_year().try_cast("int") >= first_test_year
    model = fit_sales_model(filings.where(~is_holdout))
    model.save(model_path)
    role = F.when(F.isnull("amt_fl"), "missing").when(
        is_holdout & (F.col("amt_fl") > 0), "test"
    )
    scoring_df = filings.withColumn("role", role).where("role IS NOT NULL")
    return with_estimated_sales(scoring_df, model).select(
        "filing_id", *PERIOD_KEY, "role", "amt_fl", "estimated_sales"
    )
