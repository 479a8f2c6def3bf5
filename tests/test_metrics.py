"""Tests for financial metrics and filing deduplication, using hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from ledgermill.functions.metrics import (
    METRICS,
    Assumptions,
    get_required_account_codes,
    missing_codes,
    with_metrics,
)
from ledgermill.plans.financials import company_years, filing_metrics, scaled_accounts
from tests.comparing import assert_rows
from tests.samples import filing

# A synthetic company with a balanced balance sheet. Amounts are in thousands.
ACCOUNTS = """
    FL=1000 FM=10 FO=5 FP=15 FQ=10 FR=1040 FS=300 FW=200 FX=25 FY=200 FZ=80 GA=50 GC=10 GE=15 GF=880 HJ=10
    AH=40 AJ=30 AK=10 AT=500 AU=200 BT=100 BX=200 BY=20 CF=150 CH=10 CU=50 CO=1080 1A=230
    DI=90 DL=350 DR=30 DU=250 DX=140 DY=60 EB=20 EE=850"""
EXPECTED_METRICS = """
    C_IS_Sales=1000 IS_Produits_dExplotation=1040 IS_Charges_dExplotation=880 IS_Resultat_dExplotation=160
    IS_Increase_Finished_Inventory=10 IS_Costs_Purchases=300 IS_Costs_External_Services=200
    IS_Costs_Personnal=290 IS_Costs_Taxes=20 IS_Costs_Other=5 IS_Increase_Provisions=-5 IS_Costs_D_A=60
    C_IS_EBIT=140 C_IS_EBITDA=200 C_IS_Cash_Costs=800
    BS_Accrued_Expenses=10 BS_Assets_Intangible=20 BS_Assets_PPE=300 BS_Cash=150 BS_Cash_Other=0
    BS_Actif_Ecart=0 BS_Goodwill=40 BS_Minority=50 BS_Receivables=180 BS_Stocks=100
    BS_Accrued_Revenue=20 BS_Debt=250 BS_Equity=350 BS_Passif_Ecart=0 BS_Payables=140
    BS_Payables_Other=60 BS_Provisions=30 BS_Actif=850 BS_Passif=850 BS_Assets_Total=850 BS_L_E_Total=850
    Check_Actf_Passif=0 Check_Total_Assets=0 Check_Total_L_E=0
    C_BS_Net_Fixed_Assets=370 C_BS_Working_Capital=70 C_BS_Net_Debt=100 C_BS_Equity_Adj=340
    BS_Capital_Employed=440 BS_Working_Capital_Op=140 C_BS_PPE_Gross=500
    BS_Minimum_Cash=62 C_BS_Capital_Employed_Adj=502
    C_IS_EBITDA_Margin=0.2 C_IS_EBIT_Margin=0.14 C_IS_NOPAT=100.8 C_BS_Adj_ROCE=0.200797
    C_IS_NOPAT_Margin=0.1008 C_BS_Sales_to_CE=1.992032 C_BS_Leverage=2 C_IS_Personnel_to_Sales=0.29"""


def parse_amounts(text: str) -> dict[str, float]:
    return {
        name: float(value) for name, value in (pair.split("=") for pair in text.split())
    }


def test_computes_all_metrics_for_balanced_filing(staging_of):
    staging_df = staging_of(
        filing(
            1, **{key: value * 1000 for key, value in parse_amounts(ACCOUNTS).items()}
        )
    )
    actual = filing_metrics(staging_df, METRICS).drop("filing_id").first().asDict()
    assert len(actual) == 56
    assert actual == pytest.approx(parse_amounts(EXPECTED_METRICS), abs=1e-6)


def test_scaling_to_thousands_rounds_half_to_even(staging_of):
    cases = {
        500.0: "0.0",
        1500.0: "2.0",
        2500.0: "2.0",
        -2500.0: "-2.0",
        -400.0: "0.0",
        None: "0.0",
        math.inf: "0.0",
    }
    scaled_df = scaled_accounts(
        staging_of(*(filing(i, FL=amount) for i, amount in enumerate(cases))),
        ["filing_id"],
    )
    assert_rows(
        scaled_df.selectExpr("filing_id", "string(_FL)"), enumerate(cases.values())
    )


def test_missing_account_columns_count_as_zero_and_are_not_added(spark):
    accounts_df = spark.sql("SELECT 10D AS _BR, 3D AS _BS, 5D AS _CW, 2D AS _CM")
    assert_rows(
        with_metrics(accounts_df, ["BS_Cash_Other", "BS_Stocks"]),
        [(10, 3, 5, 2, 3, 13)],
    )
    assert missing_codes(["CO"], ["Check_Actf_Passif"]) == ["1A", "EE"]
    assert len(get_required_account_codes(METRICS)) == 103


@pytest.mark.parametrize(
    ("ieee", "margins"), [(False, [None] * 3), (True, [math.inf, -math.inf, math.nan])]
)
def test_ratio_handles_division_by_zero(spark, ieee, margins):
    accounts_df = spark.sql(
        "VALUES (0, 5D), (1, -5D), (2, 0D) AS accounts(number, _FR)"
    )
    actual_df = with_metrics(
        accounts_df, ["C_IS_EBITDA_Margin"], Assumptions(ieee_division=ieee)
    )
    assert_rows(actual_df.drop("_FR"), enumerate(margins))


def test_tax_rate_and_cash_weeks_are_configurable(spark):
    accounts_df = spark.sql("SELECT 620D AS _FL, 100D AS _FR")
    actual_df = with_metrics(
        accounts_df,
        ["C_IS_NOPAT", "BS_Minimum_Cash"],
        Assumptions(tax_rate=0.25, cash_weeks=2),
    )
    assert_rows(actual_df, [(620, 100, 75, 20)])


def test_selects_top_ranked_filing_per_company_year(staging_of):
    staging_df = staging_of(
        # Form type takes precedence over entry code, and a short SIREN matches its zero-padded form.
        filing(1, "12", code_type_bilan="S"),
        filing(2, "000000012", code_motif="06"),
        filing(3, " 12 ", code_motif="1A"),
        filing(4, "12", code_type_bilan="X"),
        # Filings with unknown codes remain eligible; the first one read is selected regardless of sales.
        filing(5, "1234567890", code_type_bilan="X", code_motif="99"),
        filing(6, "1234567890", code_type_bilan=None, code_motif=None, FL=9e6),
        # Sales are compared after rounding, with ties broken by the earliest closing date.
        filing(7, "3", "20201231", FL=2400.0),
        filing(8, "3", "20200630", FL=1600.0),
        filing(9, "3", "20200131", FL=1000.0),
        filing(10, "4", "20210229"),
        filing(11, " "),
    )
    actual_df = company_years(staging_df, columns=["filing_id", "code_motif"])
    assert_rows(
        actual_df,
        [
            ("000000012", 2020, 3, "1A"),
            ("1234567890", 2020, 5, None),
            ("000000003", 2020, 8, "00"),
        ],
    )
