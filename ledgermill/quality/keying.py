"""Finding the one mistyped amount behind totals that do not add up."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgermill.functions.amounts import (
    finite_or_zero,
    staged_keys,
    staged_name,
    prevent_codegen_fusion,
)
from ledgermill.functions.metrics import ASSET_BUCKETS, get_required_account_codes
from ledgermill.operators.selection import deduplicate_by_key

# Each slip, and how the right value follows from the one that was filed.
_KEYING_ERROR_FIXES = {
    "extra_digit": "filed / 10",
    "lost_digit": "filed * 10",
    "wrong_sign": "-filed",
}


def _balance_equations() -> list[dict[str, int]]:
    """The form's six totals, each as the signs of accounts that must sum to 0."""
    assets = " + ".join(ASSET_BUCKETS.values())
    # The metrics add BS and subtract CM. On the form, BS is a write-down and CM an asset.
    written_down = set(re.findall(r"- _(\w+)", assets)) ^ {"BS", "CM"}
    gross = set(re.findall(r"_(\w+)", assets)) - written_down
    sums = [
        ("CO", gross),
        ("1A", written_down),
        ("CO", ["EE", "1A"]),
        ("EE", get_required_account_codes(["BS_L_E_Total"])),
        ("FR", "FL FM FN FO FP FQ".split()),
        ("GF", "FS FT FU FV FW FX FY FZ GA GB GC GD GE".split()),
    ]
    return [dict.fromkeys(sorted(parts), 1) | {total: -1} for total, parts in sums]


def locate_keying_errors(
    staging: DataFrame, least_gap: float = 5000, tolerance: float = 20
) -> DataFrame:
    """The filings whose ``worst_gap`` exceeds ``least_gap``, and how many ``repairs`` of one amount would close all.

    A repair drops a digit, adds one or turns the sign, and leaves no gap above ``tolerance``. If exactly one does, it
    is spelt out. Missing amounts count as 0. Only the faulty filings are shuffled, and only they try the repairs.
    """
    equations = _balance_equations()
    keys = [
        key
        for key in staged_keys(staging)
        if any(key in equation for equation in equations)
    ]
    amounts = f"array({', '.join(finite_or_zero(staged_name(key)) for key in keys)})"
    gaps = ", ".join(
        "0D"
        + "".join(
            f" + {equation[key]} * amounts[{at}]"
            for at, key in enumerate(keys)
            if key in equation
        )
        for equation in equations
    )
    accounts = ", ".join(
        f"struct('{key}' AS key, {at} AS at, array{tuple(equation.get(key, 0) for equation in equations)} AS signs)"
        for at, key in enumerate(keys)
    )
    slips = ", ".join(
        f"struct(account.key AS account_key, '{slip}' AS slip, filed AS filed_amount, {right} AS suggested_amount)"
        for slip, right in _KEYING_ERROR_FIXES.items()
    )
    gaps_after = "zip_with(gaps, account.signs, (gap, sign) -> abs(gap + sign * (trial.suggested_amount - filed)))"
    of_account = (
        f"filter(array({slips}), trial -> array_max({gaps_after}) <= {tolerance})"
    )
    of_account = re.sub(r"\bfiled\b", "amounts[account.at]", of_account)
    # As generators, the amounts and repairs are worked out once and not again in each expression that uses them.
    faulty = (
        staging.selectExpr(
            "filing_id",
            f"explode_outer(array({prevent_codegen_fusion(amounts)})) AS amounts",
        )
        .selectExpr("*", f"array({gaps}) AS gaps")
        .selectExpr("*", "array_max(transform(gaps, gap -> abs(gap))) AS worst_gap")
        .where(f"worst_gap > {least_gap}")
    )
    repairs = f"explode_outer(array(flatten(transform(array({accounts}), account -> {of_account})))) AS found"
    return (
        deduplicate_by_key(faulty, "filing_id")
        .selectExpr("filing_id", "worst_gap", repairs)
        .selectExpr(
            "*", "size(found) AS repairs", "if(size(found) = 1, found[0], NULL) AS sole"
        )
        .select("filing_id", "worst_gap", "repairs", "sole.*")
    )
