"""Rank filings for manual review by how anomalous their account composition is.

Each filing is reduced to a few signals, which are compared with the sector median and with the
company's own median over neighbouring closing dates. Deviations are robust z-scores, so the outliers
being detected do not inflate the spread estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.keys import CLOSING_DATE_COLUMN, PERIOD_KEY, sector
from ledgermill.operators.joins import broadcast_if_small, salted_join
from ledgermill.operators.ordering import with_ordered_window
from ledgermill.operators.quantiles import QUARTILES, histogram_quantiles
from ledgermill.operators.selection import best_per_closing, deduplicate_by_key
from ledgermill.plans.financials import filing_candidates
from ledgermill.workspace import checkpointed

SHARES_OF_TOTAL = {
    "fixed_assets": "C_BS_Net_Fixed_Assets",
    "stocks": "BS_Stocks",
    "receivables": "BS_Receivables",
    "cash": "BS_Cash",
    "equity": "BS_Equity",
    "debt": "BS_Debt",
    "payables": "BS_Payables",
    "net_result": "_DI",
    "imbalance": "Check_Actf_Passif",
    "turnover": "C_IS_Sales",
}
SHARES_OF_SALES = {
    "purchases": "IS_Costs_Purchases",
    "services": "IS_Costs_External_Services",
    "personnel": "IS_Costs_Personnal",
    "margin": "C_IS_EBITDA",
}

SIGNALS = {
    **{
        name: f"try_divide({metric}, BS_Passif)"
        for name, metric in SHARES_OF_TOTAL.items()
    },
    **{
        name: f"try_divide({metric}, C_IS_Sales)"
        for name, metric in SHARES_OF_SALES.items()
    },
    "size": "BS_Passif",
}

_NEIGHBOURING_CLOSINGS = 3

# Floor the spread at two percentage points, so rounding noise is not flagged as an anomaly.
_MIN_SPREAD = 0.02

# Signals are quantised to half a percentage point. asinh limits their range, which also bounds the histogram size.
_QUANTISATION_STEPS = 200

# For a normal distribution: the interquartile range and the median absolute deviation, in standard deviations.
_IQR_PER_SIGMA = 1.349
_MAD_PER_SIGMA = 0.6745


def _quantise(expr: str) -> str:
    return f"rint({expr} * {_QUANTISATION_STEPS}) / {_QUANTISATION_STEPS}"


def _compute_signals(staging: DataFrame) -> DataFrame:
    columns = [
        "code_activite",
        "BS_Passif",
        *SHARES_OF_TOTAL.values(),
        *SHARES_OF_SALES.values(),
    ]
    # Zero sales mean that the filing has no income statement, which is not an anomaly.
    filings = filing_candidates(staging, columns).withColumns(
        {
            "sector": F.coalesce(sector(), F.lit("none")),
            "C_IS_Sales": F.nullifzero("C_IS_Sales"),
        }
    )
    # asinh preserves typical ratios and compresses outliers. Spark's asinh loses all precision on large negatives.
    scaled = _quantise("sign(raw) * asinh(abs(raw))")
    signals = (
        f"transform(array({', '.join(SIGNALS.values())}), raw -> {scaled}) AS signals"
    )
    return deduplicate_by_key(
        filings.selectExpr("filing_id", *PERIOD_KEY, "code_rank", "sector", signals),
        "filing_id",
    )


def _compute_company_baselines(filings: DataFrame) -> DataFrame:
    """Compute each signal's median over the neighbouring authoritative filings, per company and closing date."""
    company_window = Window.partitionBy("SIREN").orderBy(CLOSING_DATE_COLUMN)
    neighbour_signals = F.concat(
        F.collect_list("signals").over(
            company_window.rowsBetween(-_NEIGHBOURING_CLOSINGS, -1)
        ),
        F.collect_list("signals").over(
            company_window.rowsBetween(1, _NEIGHBOURING_CLOSINGS)
        ),
    )
    sorted_values = "transform(signals, (signal, at) -> sort_array(array_compact(transform(others, other -> other[at]))))"
    median = "(get(known, int((size(known) - 1) / 2)) + get(known, int(size(known) / 2))) / 2"
    closings = best_per_closing(filings).withColumn("others", neighbour_signals)
    return closings.selectExpr(
        *PERIOD_KEY, f"transform({sorted_values}, known -> {median}) AS usual"
    )


def _compute_sector_baselines(filings: DataFrame) -> DataFrame:
    """Compute an array per sector with each signal's median, spread and spread of shifts from the company baseline."""
    pairs = filings.selectExpr(
        "sector", "posexplode(arrays_zip(signals, shifts)) AS (signal, pair)"
    )
    observations = pairs.selectExpr(
        "sector",
        "signal",
        "stack(2, false, pair.signals, true, abs(pair.shifts)) AS (is_shift, reading)",
    )
    group_keys = ["sector", "signal", "is_shift"]
    histogram = (
        observations.dropna()
        .groupBy(*group_keys, F.expr(_quantise("reading")).alias("step"))
        .count()
    )

    def aggregate_spread(condition: str, spread_expr: str) -> Column:
        return F.expr(
            f"greatest(max({spread_expr}) FILTER (WHERE {condition}), {_MIN_SPREAD}D)"
        )

    baselines = (
        histogram_quantiles(histogram, group_keys, "step", QUARTILES)
        .groupBy("sector", "signal")
        .agg(
            F.expr("max(median) FILTER (WHERE NOT is_shift)").alias("median"),
            aggregate_spread(
                "NOT is_shift", f"(upper_quartile - lower_quartile) / {_IQR_PER_SIGMA}"
            ).alias("spread"),
            aggregate_spread("is_shift", f"median / {_MAD_PER_SIGMA}").alias(
                "shift_spread"
            ),
        )
    )
    sorted_baselines = F.sort_array(
        F.collect_list(F.struct("signal", "median", "spread", "shift_spread"))
    )
    return baselines.groupBy("sector").agg(sorted_baselines.alias("norms"))


def _root_mean_square(deviations: str) -> str:
    non_null = f"array_compact({deviations})"
    return f"sqrt(try_divide(aggregate({non_null}, 0D, (total, z) -> total + z * z), size({non_null})))"


def score_filing_anomalies(staging: DataFrame) -> DataFrame:
    """Return each usable filing's ``score``, rank (``place``, 1 is most anomalous) and top contributor (``main_signal``).

    ``sector_score`` and ``history_score`` are root mean squares of robust z-scores, so about 1 is typical. ``score``
    is their mean, or just ``sector_score`` for a company with no other closing date.
    """
    filings = checkpointed(_compute_signals(staging))
    with_history = salted_join(
        filings, _compute_company_baselines(filings), PERIOD_KEY, "filing_id"
    )
    shifts = F.expr("zip_with(signals, usual, (signal, habit) -> signal - habit)")
    with_shifts = checkpointed(
        with_history.withColumn("shifts", shifts).drop("usual", "code_rank")
    )
    deviations = with_shifts.join(
        broadcast_if_small(checkpointed(_compute_sector_baselines(with_shifts))),
        "sector",
    ).selectExpr(
        "*",
        "zip_with(signals, norms, (signal, norm) -> abs(signal - norm.median) / norm.spread) AS from_sector",
        "zip_with(shifts, norms, (shift, norm) -> abs(shift) / norm.shift_spread) AS from_history",
        "zip_with(from_sector, from_history, (one, other) -> one + coalesce(other, one)) AS combined",
    )
    signal_names = ", ".join(f"'{name}'" for name in SIGNALS)
    scores = deviations.selectExpr(
        "filing_id",
        *PERIOD_KEY,
        "sector",
        f"{_root_mean_square('from_sector')} AS sector_score",
        f"{_root_mean_square('from_history')} AS history_score",
        "(sector_score + coalesce(history_score, sector_score)) / 2 AS score",
        f"elt(int(array_position(combined, array_max(combined))), {signal_names}) AS main_signal",
    )
    ranked = with_ordered_window(
        checkpointed(scores), [], [F.desc("score"), "filing_id"]
    )
    return ranked.select(*scores.columns, F.col("position").alias("place"))
