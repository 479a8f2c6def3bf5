"""DuckDB reference queries for cross-checking the job queries against the tables in a data folder.

The formulas are duplicated on purpose: if they were shared, a sign error would go undetected.
"""

import re

# DuckDB supports lateral column aliases, so an expression can reference earlier aliases.
_METRICS = """
    _FL AS C_IS_Sales, _FR AS IS_Produits_dExplotation, _GF AS IS_Charges_dExplotation,
    _FR - _GF AS IS_Resultat_dExplotation,
    _FM + _FN AS IS_Increase_Finished_Inventory,
    _FS + _FT + _FU + _FV AS IS_Costs_Purchases,
    _FW AS IS_Costs_External_Services,
    _FY + _FZ + _HJ AS IS_Costs_Personnal,
    _FX - _FO AS IS_Costs_Taxes,
    _GE - _FQ AS IS_Costs_Other,
    _GB + _GC + _GD - _FP AS IS_Increase_Provisions,
    _GA + _GB + _GC + _GD AS IS_Costs_D_A,
    _FR - _GF - _HJ - _FM - _FN AS C_IS_EBIT,
    C_IS_EBIT + IS_Costs_D_A AS C_IS_EBITDA,
    _FL - C_IS_EBITDA AS C_IS_Cash_Costs,
    _CH - _CI AS BS_Accrued_Expenses,
    _AJ - _AK + _AL - _AM + _AF - _AG + _AB - _AC + _CX - _CQ AS BS_Assets_Intangible,
    _AT - _AU + _AX - _AY + _AP - _AQ + _AV - _AW + _AR - _AS + _AN - _AO AS BS_Assets_PPE,
    _BH - _BI + _CF - _CG + _BF - _BG + _CD - _CE + _AA AS BS_Cash,
    _CW - _CM AS BS_Cash_Other, _CN AS BS_Actif_Ecart, _AH - _AI AS BS_Goodwill,
    _CU - _CV + _BD - _BE + _BB - _BC + _CS - _CT AS BS_Minority,
    _BZ - _CA + _BV - _BW + _CB - _CC + _BX - _BY AS BS_Receivables,
    _BN - _BO + _BP - _BQ + _BT - _BU + _BL - _BM + _BR + _BS AS BS_Stocks,
    _EB AS BS_Accrued_Revenue, _EA + _DT + _DU + _DV + _DS AS BS_Debt, _DO + _DL AS BS_Equity,
    _ED AS BS_Passif_Ecart, _DW + _DX AS BS_Payables, _DY + _DZ AS BS_Payables_Other, _DR AS BS_Provisions,
    _EB + BS_Debt + BS_Equity + _ED + BS_Payables + BS_Payables_Other + _DR AS BS_L_E_Total,
    BS_Accrued_Expenses + BS_Assets_Intangible + BS_Assets_PPE + BS_Cash + BS_Cash_Other + _CN + BS_Goodwill
        + BS_Minority + BS_Receivables + BS_Stocks AS BS_Assets_Total,
    _CO - _1A AS BS_Actif, _EE AS BS_Passif,
    BS_Actif - _EE AS Check_Actf_Passif,
    BS_Assets_Total - BS_Actif AS Check_Total_Assets,
    BS_L_E_Total - _EE AS Check_Total_L_E,
    BS_Assets_Intangible + BS_Assets_PPE + BS_Minority AS C_BS_Net_Fixed_Assets,
    BS_Receivables + BS_Stocks + BS_Accrued_Expenses - _EB - BS_Payables - BS_Payables_Other AS C_BS_Working_Capital,
    BS_Debt - BS_Cash - BS_Cash_Other AS C_BS_Net_Debt,
    BS_Equity - BS_Goodwill + _ED - _CN + _DR AS C_BS_Equity_Adj,
    C_BS_Net_Fixed_Assets + C_BS_Working_Capital AS BS_Capital_Employed,
    round_even(C_IS_Cash_Costs * 4 / 52, 0) + 0 AS BS_Minimum_Cash,
    BS_Capital_Employed + BS_Minimum_Cash AS C_BS_Capital_Employed_Adj,
    BS_Receivables + BS_Stocks - BS_Payables AS BS_Working_Capital_Op,
    _AT + _AX + _AP + _AV + _AR + _AN AS C_BS_PPE_Gross,
    C_IS_EBITDA / nullif(_FL, 0) AS C_IS_EBITDA_Margin,
    C_IS_EBIT / nullif(_FL, 0) AS C_IS_EBIT_Margin,
    C_IS_EBIT * 0.72 AS C_IS_NOPAT,
    C_IS_NOPAT / nullif(C_BS_Capital_Employed_Adj, 0) AS C_BS_Adj_ROCE,
    C_IS_NOPAT / nullif(_FL, 0) AS C_IS_NOPAT_Margin,
    _FL / nullif(C_BS_Capital_Employed_Adj, 0) AS C_BS_Sales_to_CE,
    C_IS_EBITDA / nullif(C_BS_Net_Debt, 0) AS C_BS_Leverage,
    IS_Costs_Personnal / nullif(_FL, 0) AS C_IS_Personnel_to_Sales"""

_CODES = sorted({"DI", "YP", *re.findall(r"\b_(\w\w)\b", _METRICS)})

# Common table expressions: filings, usable, best and company_financials.
FILING_TABLES = rf"""
scaled AS (
    SELECT *, CASE WHEN isfinite(COLUMNS('^amt_(.*)')) THEN round_even(COLUMNS('^amt_(.*)') / 1000, 0) + 0 ELSE 0 END
        AS "_\1"
    FROM (SELECT DISTINCT ON (filing_id) * FROM staged_filings)),
filings AS (SELECT *, {_METRICS} FROM scaled),
usable AS (
    SELECT * EXCLUDE (siren, code_type_bilan, code_motif),
        repeat('0', 9 - length(trim(f.siren, ' '))) || trim(f.siren, ' ') AS SIREN,
        date_cloture_exercice[:4] AS year,
        coalesce(list_position(['C', 'K', 'S', 'B', 'A'], f.code_type_bilan), 9) AS type_rank,
        coalesce(list_position(['00', '01', '1A', '06'], f.code_motif), 9) AS entry_rank,
        CASE WHEN type_rank < 9 THEN f.code_type_bilan END AS code_type_bilan,
        CASE WHEN entry_rank < 9 THEN f.code_motif END AS code_motif
    FROM filings f
    WHERE trim(f.siren, ' ') <> '' AND regexp_full_match(date_cloture_exercice, '[0-9]{{8}}')
        AND year(try_strptime(date_cloture_exercice, '%Y%m%d')) > 0),
best AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY SIREN, date_cloture_exercice ORDER BY type_rank, entry_rank, filing_id) = 1),
company_financials AS (
    SELECT *, 'filing' AS source FROM best
    QUALIFY row_number() OVER (PARTITION BY SIREN, year ORDER BY _FL DESC, date_cloture_exercice) = 1)"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

# Common table expressions: headings, extract_rows and extract_financials.
EXTRACT_TABLES = rf"""
headings AS (
    SELECT row_number() OVER (ORDER BY field_number) AS place, heading, split_part(heading, ' ', 1) AS word,
        CASE WHEN length(word) = 2 AND word <> 'PC' AND word NOT LIKE '%1%' THEN word END AS code
    FROM extract_header),
records AS (
    SELECT line_id, regexp_extract_all(csv_line || ',', '({_CSV_FIELD}),', 1) AS fields
    FROM extract_lines
    WHERE regexp_full_match(csv_line || ',', '(?:{_CSV_FIELD},)*')),
cells AS (
    SELECT line_id, heading, code,
        nullif(trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' '), '') AS text
    FROM (SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
          FROM records WHERE len(fields) = (SELECT count(*) FROM headings))
    JOIN headings USING (place)),
named AS (
    SELECT line_id,
        max(repeat('0', 9 - length(text)) || text) FILTER (heading = 'SIREN') AS SIREN,
        max(text) FILTER (heading = 'Années de l''exercice' AND regexp_full_match(text, '[0-9]{{4}}')) AS year,
        max(text) FILTER (heading = 'Raison sociale') AS company_name,
        max(text) FILTER (heading = 'PC Code postal') AS postcode,
        map_from_entries(list((code, try_cast(text AS DOUBLE))) FILTER (
            code IS NOT NULL AND regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        )) AS amounts
    FROM cells GROUP BY line_id),
extract_rows AS (
    SELECT l.line_id, named.* EXCLUDE (line_id),
        CASE WHEN named.line_id IS NULL THEN 'bad_record' WHEN SIREN IS NULL OR year IS NULL THEN 'bad_key'
             ELSE 'ok' END AS status
    FROM extract_lines l LEFT JOIN named ON named.line_id = l.line_id),
extract_financials AS (
    SELECT *, {_METRICS}, 'extract' AS source
    FROM (SELECT line_id, SIREN, year, {", ".join(f"coalesce(amounts['{code}'], 0) AS _{code}" for code in _CODES)}
          FROM extract_rows WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY SIREN, year ORDER BY _FL DESC, line_id) = 1)"""

# All of the CTEs above, plus merged_financials.
BOTH_TABLES = f"""{FILING_TABLES}, {EXTRACT_TABLES},
merged_financials AS (
    SELECT * FROM extract_financials
    UNION ALL BY NAME
    SELECT * FROM company_financials ANTI JOIN extract_financials USING (SIREN, year))"""

_HEALTH = "Check_Total_Assets, Check_Total_L_E, C_BS_Net_Debt, C_IS_EBITDA_Margin, C_BS_Adj_ROCE"

COMPANY_FINANCIALS = f"""WITH {FILING_TABLES}
SELECT SIREN, year, source, date_cloture_exercice, code_type_bilan, code_motif, denomination, _1a AS _1A, _di AS _DI,
    C_IS_Sales, C_IS_EBITDA, {_HEALTH}
FROM company_financials"""

EXTRACT_FINANCIALS = f"""WITH {EXTRACT_TABLES}
SELECT SIREN, year, source, _CO, _DI, _YP, C_IS_Sales, C_IS_EBIT, C_IS_EBITDA, BS_Actif, BS_Assets_Intangible,
    {_HEALTH}
FROM extract_financials"""

EXPORT_BULK_CSV = f"""WITH {FILING_TABLES}
SELECT SIREN, year, source, date_cloture_exercice, code_type_bilan, code_motif, denomination, adresse, code_postal,
    _di AS _DI, C_IS_Sales, C_IS_EBITDA, C_BS_Net_Debt, C_IS_EBITDA_Margin, C_IS_NOPAT, C_BS_Adj_ROCE
FROM company_financials"""

LOAD_SQL_TABLE = f"""WITH {BOTH_TABLES}
SELECT SIREN, year, source, _AS, _BY, _DI, _DO, C_IS_Sales, C_IS_EBITDA, BS_Actif, {_HEALTH}, C_BS_Leverage
FROM merged_financials"""

READ_EXTRACT = f"""WITH {EXTRACT_TABLES}
SELECT line_id, status, SIREN, year, company_name, postcode,
    {", ".join(f"amounts['{code}'] AS _{code}" for code in "AB AS CO DI EE FL FR GF HJ YP".split())}
FROM extract_rows"""

BEST_FILING = f"""WITH {FILING_TABLES}
SELECT SIREN, date_cloture_exercice, filing_id, code_type_bilan, code_motif, candidates,
    CASE WHEN isfinite(amt_fl) THEN amt_fl END AS amt_fl,
    CASE WHEN isfinite(amt_di) THEN amt_di END AS amt_di,
    CASE WHEN isfinite(amt_ee) THEN amt_ee END AS amt_ee
FROM best
JOIN (SELECT SIREN, date_cloture_exercice, count(*) AS candidates FROM usable GROUP BY ALL)
    USING (SIREN, date_cloture_exercice)"""

# Common table expression: staging deduplicated by content, with the filing IDs that share each row's content.
CONTENT_TABLE = """
contents AS (
    SELECT * EXCLUDE (filing_id, delivery_year, delivery_month, delivered_at),
        min(filing_id) AS first_id, list(DISTINCT filing_id) AS ids, count(*) AS copies,
        arg_min(delivery_year, filing_id) AS first_year, arg_min(delivery_month, filing_id) AS first_month
    FROM staged_filings GROUP BY ALL)"""

COMPACT_STAGING = f"""WITH {CONTENT_TABLE}
SELECT first_id AS filing_id, siren, date_cloture_exercice, first_year AS delivery_year,
    first_month AS delivery_month, copies, len(ids) AS deliveries
FROM contents"""

INCOME_STATEMENT = f"""WITH {FILING_TABLES}
SELECT filing_id, C_IS_Sales, COLUMNS('^IS_'), C_IS_EBIT, C_IS_EBITDA, C_IS_Cash_Costs FROM filings"""

ASSET_BUCKETS = f"""WITH {FILING_TABLES}
SELECT filing_id, BS_Accrued_Expenses, BS_Assets_Intangible, BS_Assets_PPE, BS_Cash, BS_Cash_Other, BS_Actif_Ecart,
    BS_Goodwill, BS_Minority, BS_Receivables, BS_Stocks
FROM filings"""

BALANCE_CHECKS = f"""WITH {FILING_TABLES}
SELECT filing_id, BS_Accrued_Revenue, BS_Debt, BS_Equity, BS_Passif_Ecart, BS_Payables, BS_Payables_Other,
    BS_Provisions, BS_L_E_Total, BS_Assets_Total, BS_Actif, BS_Passif, COLUMNS('^Check_')
FROM filings"""

CAPITAL_STRUCTURE = f"""WITH {FILING_TABLES}
SELECT filing_id, C_BS_Net_Fixed_Assets, C_BS_Working_Capital, C_BS_Net_Debt, C_BS_Equity_Adj, BS_Capital_Employed,
    BS_Minimum_Cash, C_BS_Capital_Employed_Adj, BS_Working_Capital_Op, C_BS_PPE_Gross
FROM filings"""

FINANCIAL_RATIOS = f"""WITH {FILING_TABLES}
SELECT filing_id, C_IS_EBITDA_Margin, C_IS_EBIT_Margin, C_IS_NOPAT, C_BS_Adj_ROCE, C_IS_NOPAT_Margin,
    C_BS_Sales_to_CE, C_BS_Leverage, C_IS_Personnel_to_Sales
FROM filings"""
