"""Predict a company's sector from its accounts using leave-one-out Gaussian naive Bayes.

The model consists only of per-sector sufficient statistics, computed in one aggregation. Subtracting a company's
own contribution gives the model trained on all other companies, so stated sectors are cross-validated without folds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.analytics.peers import (
    PROFILE_FEATURES,
    get_latest_trading_years,
    share_of_sales,
)
from ledgermill.functions.keys import sector
from ledgermill.workers import register_pickle_by_value
from ledgermill.workspace import checkpointed

register_pickle_by_value(__name__)

INPUTS = (
    *PROFILE_FEATURES.values(),
    "_FS",
    "_FU",
    "IS_Costs_Taxes",
    "IS_Costs_D_A",
    "BS_Stocks",
    "BS_Receivables",
    "BS_Payables",
    "BS_Passif",
    "C_BS_PPE_Gross",
)

# Shrink each sector's variance towards this prior, weighted as a few companies, to stabilise small sectors.
_PRIOR_VARIANCE = 0.005
_PRIOR_COMPANIES = 3


def _log_posterior(
    features: np.ndarray, count: int, sums: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    if count == 0:
        return np.full(len(features), -np.inf)
    scatter = np.maximum(sum_squares - sums**2 / count, 0)
    variance = (scatter + _PRIOR_COMPANIES * _PRIOR_VARIANCE) / (
        count + _PRIOR_COMPANIES
    )
    return np.log(count) - 0.5 * (
        (features - sums / count) ** 2 / variance + np.log(variance)
    ).sum(axis=1)


def _predict_sectors(
    sector_stats: list[tuple], stated_sectors: pa.Array, feature_lists: pa.Array
) -> pa.Array:
    features = feature_lists.flatten().to_numpy().reshape(len(stated_sectors), -1)
    labels = stated_sectors.to_numpy(zero_copy_only=False)
    best_score = np.full(len(stated_sectors), -np.inf)
    best_sector = np.full(len(stated_sectors), None)
    for name, count, sums, sum_squares in sector_stats:
        score = _log_posterior(features, count, sums, sum_squares)
        is_member = labels == name
        held_out = features[is_member]
        score[is_member] = _log_posterior(
            held_out, count - 1, sums - held_out, sum_squares - held_out**2
        )
        best_sector[score > best_score] = name
        best_score = np.maximum(best_score, score)
    return pa.array(best_sector, pa.string())


def infer_missing_sector(staging: DataFrame) -> DataFrame:
    """Return the ``stated_sector`` and ``predicted_sector`` for each company's latest year with sales."""
    # The square root transform spreads out the many shares close to zero.
    shares = f"transform(array({', '.join(map(share_of_sales, INPUTS))}), share -> sign(share) * sqrt(abs(share)))"
    latest = get_latest_trading_years(staging, ["code_activite", *INPUTS])
    companies = checkpointed(
        latest.select(
            "SIREN", sector().alias("stated_sector"), F.expr(shares).alias("features")
        )
    )
    moments = (
        F.array(*(F.sum(F.col("features")[i] ** power) for i in range(len(INPUTS))))
        for power in (1, 2)
    )
    stats_df = companies.dropna().groupBy("stated_sector").agg(F.count("*"), *moments)
    # Safe to collect: sector codes are two characters, so their cardinality is bounded regardless of company count.
    stats_rows = sorted(stats_df.collect())
    sector_stats = [
        (name, count, np.array(sums), np.array(sum_squares))
        for name, count, sums, sum_squares in stats_rows
    ]

    @F.arrow_udf("string")
    def predict(stated_sectors: pa.Array, features: pa.Array) -> pa.Array:
        return _predict_sectors(sector_stats, stated_sectors, features)

    return companies.select(
        "SIREN",
        "stated_sector",
        predict("stated_sector", "features").alias("predicted_sector"),
    )
