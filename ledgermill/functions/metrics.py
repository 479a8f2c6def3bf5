"""The 56 financial metrics, as formulas over account columns in thousands.

Four definitions look like bugs but are what downstream consumers expect: ``BS_Stocks`` adds the
write-down BS, ``BS_Cash_Other`` subtracts CM, ``C_BS_Leverage`` is EBITDA over net debt, and GB, GC and
GD count both as provisions and as depreciation. Misspelled metric names are preserved for the same reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from ledgermill.functions.amounts import published_keys, published_name

# The published metric names and their definitions. _XX is the amount of account XX.
INCOME_STATEMENT = {
    "C_IS_Sales": "_FL",
    "IS_Produits_dExplotation": "_FR",
    "IS_Charges_dExplotation": "_GF",
    "IS_Resultat_dExplotation": "_FR - _GF",
    "IS_Increase_Finished_Inventory": "_FM + _FN",
    "IS_Costs_Purchases": "_FS + _FT + _FU + _FV",
    "IS_Costs_External_Services": "_FW",
    "IS_Costs_Personnal": "_FY + _FZ + _HJ",
    "IS_Costs_Taxes": "_FX - _FO",
    "IS_Costs_Other": "_GE - _FQ",
    "IS_Increase_Provisions": "_GB + _GC + _GD - _FP",
    "IS_Costs_D_A": "_GA + _GB + _GC + _GD",
}
EARNINGS = {
    "C_IS_EBIT": "IS_Resultat_dExplotation - _HJ - _FM - _FN",
    "C_IS_EBITDA": "C_IS_EBIT + IS_Costs_D_A",
    "C_IS_Cash_Costs": "C_IS_Sales - C_IS_EBITDA",
}
ASSET_BUCKETS = {
    "BS_Accrued_Expenses": "_CH - _CI",
    "BS_Assets_Intangible": "_AJ - _AK + _AL - _AM + _AF - _AG + _AB - _AC + _CX - _CQ",
    "BS_Assets_PPE": "_AT - _AU + _AX - _AY + _AP - _AQ + _AV - _AW + _AR - _AS + _AN - _AO",
    "BS_Cash": "_BH - _BI + _CF - _CG + _BF - _BG + _CD - _CE + _AA",
    "BS_Cash_Other": "_CW - _CM",
    "BS_Actif_Ecart": "_CN",
    "BS_Goodwill": "_AH - _AI",
    "BS_Minority": "_CU - _CV + _BD - _BE + _BB - _BC + _CS - _CT",
    "BS_Receivables": "_BZ - _CA + _BV - _BW + _CB - _CC + _BX - _BY",
    "BS_Stocks": "_BN - _BO + _BP - _BQ + _BT - _BU + _BL - _BM + _BR + _BS",
}
LIABILITY_BUCKETS = {
    "BS_Accrued_Revenue": "_EB",
    "BS_Debt": "_EA + _DT + _DU + _DV + _DS",
    "BS_Equity": "_DO + _DL",
    "BS_Passif_Ecart": "_ED",
    "BS_Payables": "_DW + _DX",
    "BS_Payables_Other": "_DY + _DZ",
    "BS_Provisions": "_DR",
}
BALANCE_CHECKS = {
    "BS_L_E_Total": " + ".join(LIABILITY_BUCKETS),
    "BS_Assets_Total": " + ".join(ASSET_BUCKETS),
    "BS_Actif": "_CO - _1A",
    "BS_Passif": "_EE",
    "Check_Actf_Passif": "BS_Actif - BS_Passif",
    "Check_Total_Assets": "BS_Assets_Total - BS_Actif",
    "Check_Total_L_E": "BS_L_E_Total - BS_Passif",
}
CAPITAL_STRUCTURE = {
    "C_BS_Net_Fixed_Assets": "BS_Assets_Intangible + BS_Assets_PPE + BS_Minority",
    "C_BS_Working_Capital": (
        "BS_Receivables + BS_Stocks + BS_Accrued_Expenses - BS_Accrued_Revenue - BS_Payables - BS_Payables_Other"
    ),
    "C_BS_Net_Debt": "BS_Debt - BS_Cash - BS_Cash_Other",
    "C_BS_Equity_Adj": "BS_Equity - BS_Goodwill + BS_Passif_Ecart - BS_Actif_Ecart + BS_Provisions",
    "BS_Capital_Employed": "C_BS_Net_Fixed_Assets + C_BS_Working_Capital",
    "BS_Minimum_Cash": "rint(C_IS_Cash_Costs * {cash_weeks} / 52) + 0",
    "C_BS_Capital_Employed_Adj": "BS_Capital_Employed + BS_Minimum_Cash",
    "BS_Working_Capital_Op": "BS_Receivables + BS_Stocks - BS_Payables",
    "C_BS_PPE_Gross": "_AT + _AX + _AP + _AV + _AR + _AN",
}
RETURNS = {
    "C_IS_EBITDA_Margin": "try_divide(C_IS_EBITDA, C_IS_Sales)",
    "C_IS_EBIT_Margin": "try_divide(C_IS_EBIT, C_IS_Sales)",
    "C_IS_NOPAT": "C_IS_EBIT * (1 - {tax_rate})",
    "C_BS_Adj_ROCE": "try_divide(C_IS_NOPAT, C_BS_Capital_Employed_Adj)",
    "C_IS_NOPAT_Margin": "try_divide(C_IS_NOPAT, C_IS_Sales)",
    "C_BS_Sales_to_CE": "try_divide(C_IS_Sales, C_BS_Capital_Employed_Adj)",
    "C_BS_Leverage": "try_divide(C_IS_EBITDA, C_BS_Net_Debt)",
    "C_IS_Personnel_to_Sales": "try_divide(IS_Costs_Personnal, C_IS_Sales)",
}

FORMULAS = (
    INCOME_STATEMENT
    | EARNINGS
    | ASSET_BUCKETS
    | LIABILITY_BUCKETS
    | BALANCE_CHECKS
    | CAPITAL_STRUCTURE
    | RETURNS
)
METRICS = tuple(FORMULAS)
RATIOS = tuple(
    name for name, formula in RETURNS.items() if formula.startswith("try_divide")
)


@dataclass(frozen=True)
class Assumptions:
    """Parameters used by the metric formulas.

    Division by zero returns null, which keeps averages usable. With ``ieee_division`` it returns infinity
    or NaN instead, as in IEEE 754 floating-point arithmetic.
    """

    tax_rate: float = 0.28
    cash_weeks: float = 4
    ieee_division: bool = False

    def formula(self, metric: str) -> str:
        """Return a metric's SQL formula with these assumptions applied."""
        formula = FORMULAS[metric].format(
            tax_rate=self.tax_rate, cash_weeks=self.cash_weeks
        )
        if self.ieee_division:
            return re.sub(
                r"try_divide\((\w+), \w+\)",
                r"coalesce(\g<0>, \1 * double('Infinity'))",
                formula,
            )
        return formula


@cache
def _get_dependencies(metric: str) -> frozenset[str]:
    """Return every metric and account column that a metric depends on, directly or transitively."""
    direct_deps = {
        token
        for token in re.findall(r"\w+", FORMULAS[metric])
        if token in FORMULAS or token.startswith("_")
    }
    return frozenset(direct_deps).union(
        *(_get_dependencies(dep) for dep in direct_deps if dep in FORMULAS)
    )


def _is_base_metric(name: str) -> bool:
    """Return whether ``name`` is a metric that depends only on account columns."""
    return name in FORMULAS and _get_dependencies(name).isdisjoint(FORMULAS)


def _expand_formula(name: str, assumptions: Assumptions) -> str:
    """Recursively expand a derived metric into accounts and base metrics. Other tokens are returned unchanged."""
    if name not in FORMULAS or _is_base_metric(name):
        return name
    return (
        "("
        + re.sub(
            r"\w+",
            lambda match: _expand_formula(match[0], assumptions),
            assumptions.formula(name),
        )
        + ")"
    )


def _with_dependencies(columns: Iterable[str]) -> set[str]:
    columns = set(columns)
    return columns.union(
        *(_get_dependencies(name) for name in columns if name in FORMULAS)
    )


def get_required_account_codes(columns: Iterable[str]) -> list[str]:
    """Return the account keys needed to produce the given metric and ``_XX`` columns."""
    return sorted(
        name[1:] for name in _with_dependencies(columns) if name.startswith("_")
    )


def missing_codes(
    available_codes: Iterable[str], metrics: Iterable[str] = METRICS
) -> list[str]:
    """Return the required account keys that are not in ``available_codes``. The metrics treat them as 0."""
    return sorted(set(get_required_account_codes(metrics)) - set(available_codes))


def with_metrics(
    df: DataFrame,
    metrics: Iterable[str] = METRICS,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Add metric columns to a DataFrame of zero-filled ``_XX`` amounts.

    Uses two projections, one for base metrics and one for derived metrics, because each additional projection
    would copy the whole wide row again. No shuffle is required.
    """
    metrics = list(metrics)
    required_cols = _with_dependencies(metrics)
    base_metrics = [
        name for name in FORMULAS if name in required_cols and _is_base_metric(name)
    ]
    derived_exprs = (
        f"{_expand_formula(name, assumptions)} AS {name}"
        for name in metrics
        if name not in base_metrics
    )
    missing_cols = [
        published_name(key) for key in missing_codes(published_keys(df), metrics)
    ]
    if missing_cols:
        df = df.selectExpr("*", *(f"0D AS {name}" for name in missing_cols))
    df = df.selectExpr(
        "*", *(f"{FORMULAS[name]} AS {name}" for name in base_metrics)
    ).selectExpr("*", *derived_exprs)
    return df.drop(
        *missing_cols, *(name for name in base_metrics if name not in metrics)
    )
