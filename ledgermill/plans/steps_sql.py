"""DuckDB reference queries for cross-checking the individual pipeline steps on staging and the extract."""

from ledgermill.plans.queries_sql import (
    BOTH_TABLES,
    CONTENT_TABLE,
    EXTRACT_TABLES,
    FILING_TABLES,
)

DROP_DELIVERY_COLUMNS = (
    "SELECT * EXCLUDE (delivery_year, delivery_month, delivered_at) FROM staged_filings"
)

DISTINCT_ROWS = f"""WITH {CONTENT_TABLE}
SELECT first_id AS filing_id, * EXCLUDE (first_id, ids, copies, first_year, first_month) FROM contents"""

PAD_COMPANY_ID = """
SELECT DISTINCT f.siren AS as_filed,
    repeat('0', 9 - length(trim(f.siren, ' '))) || nullif(trim(f.siren, ' '), '') AS SIREN
FROM staged_filings f"""

CALENDAR_YEAR = (
    f"WITH {FILING_TABLES} SELECT filing_id, date_cloture_exercice, year FROM usable"
)

FISCAL_YEAR = f"""WITH {FILING_TABLES}
SELECT filing_id, date_cloture_exercice,
    year(try_strptime(date_cloture_exercice, '%Y%m%d') - INTERVAL 6 MONTH)::INT AS fiscal_year
FROM usable"""

RANK_CODES = """
SELECT DISTINCT filing_id, code_type_bilan, code_motif,
    5 * coalesce(list_position(['C', 'K', 'S', 'B', 'A'], code_type_bilan) - 1, 5)
        + coalesce(list_position(['00', '01', '1A', '06'], code_motif) - 1, 4) AS code_rank
FROM staged_filings"""

CAST_AMOUNT_COLUMNS = f"""WITH {EXTRACT_TABLES}
SELECT line_id, unnest(map_keys(amounts)) AS account_key, unnest(map_values(amounts)) AS amount FROM extract_rows"""

CONFORM_KEYS = f"""WITH {BOTH_TABLES}
SELECT usable.SIREN, year, 'filing' AS source, filing_id, NULL::BIGINT AS line_id
FROM usable JOIN staged_filings USING (filing_id)
UNION ALL
SELECT SIREN, year, 'extract', NULL, line_id FROM extract_rows WHERE status = 'ok'"""

EARNINGS = f"WITH {FILING_TABLES} SELECT filing_id, C_IS_EBIT, C_IS_EBITDA, C_IS_Cash_Costs FROM filings"

LIABILITY_BUCKETS = f"""WITH {FILING_TABLES}
SELECT filing_id, BS_Accrued_Revenue, BS_Debt, BS_Equity, BS_Passif_Ecart, BS_Payables, BS_Payables_Other, BS_Provisions
FROM filings"""

MINIMUM_CASH = f"WITH {FILING_TABLES} SELECT filing_id, BS_Minimum_Cash, C_BS_Capital_Employed_Adj FROM filings"

RATIOS = f"""WITH {FILING_TABLES}
SELECT SIREN, year::INT AS year, C_IS_EBITDA_Margin, C_IS_EBIT_Margin, C_BS_Adj_ROCE, C_IS_NOPAT_Margin,
    C_BS_Sales_to_CE, C_BS_Leverage, C_IS_Personnel_to_Sales
FROM company_financials"""

TOP_SALES_PER_YEAR = f"""WITH {FILING_TABLES}
SELECT SIREN, year, date_cloture_exercice, filing_id, C_IS_Sales FROM company_financials"""

SOURCE_PRECEDENCE = f"""WITH {BOTH_TABLES}
SELECT SIREN, year, source, filing_id, line_id, C_IS_Sales FROM merged_financials"""
