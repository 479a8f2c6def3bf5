"""Reference DuckDB SQL queries used to cross-check the data quality reports."""

from ledgermill.plans.queries_sql import BOTH_TABLES, CONTENT_TABLE, FILING_TABLES

DELIVERY_INVENTORY = """
WITH files AS (
    SELECT *, string_split(regexp_extract(file_path, '(?s)Bilans_Donnees_Saisies/(.*)', 1), '/') AS parts
    FROM delivery_files)
SELECT f.file_path,
    CASE right(f.file_path, 4) WHEN '.zip' THEN 'archive' WHEN '.md5' THEN 'checksum' ELSE 'other' END AS kind,
    CASE WHEN len(f.parts) > 3 THEN f.parts[2] END AS delivery_year,
    CASE WHEN len(f.parts) > 3 THEN f.parts[3] END AS delivery_month,
    octet_length(f.file_bytes) AS size_bytes, min(f.file_path) OVER (PARTITION BY f.file_bytes) AS first_copy,
    starts_with(lower(checksum.file_bytes::VARCHAR), md5(f.file_bytes)) AS checksum_ok
FROM files f LEFT JOIN files checksum ON checksum.file_path = f.file_path || '.md5'"""

DELIVERY_GAPS = """
WITH days AS (SELECT delivered_at::DATE AS day, count(DISTINCT filing_id) AS filings FROM staged_filings GROUP BY ALL),
neighbours AS (
    SELECT day AS last_delivery, lead(day) OVER (ORDER BY day) AS next_delivery,
        filings AS filings_before, lead(filings) OVER (ORDER BY day) AS filings_after
    FROM days)
SELECT last_delivery, next_delivery, count(*)::INT AS missing_weekdays, filings_before, filings_after
FROM (SELECT *, unnest(range(1, next_delivery - last_delivery)) AS step FROM neighbours)
WHERE isodow(last_delivery + step::INT) <= 5
GROUP BY ALL"""

FILING_DELAYS = f"""WITH {FILING_TABLES},
periods AS (
    SELECT year::INT AS closing_year,
        (min(delivered_at)::DATE - try_strptime(date_cloture_exercice, '%Y%m%d')::DATE)::INT AS delay
    FROM usable GROUP BY SIREN, date_cloture_exercice, year)
SELECT closing_year, count(*) FILTER (delay >= 0) AS periods, count(*) FILTER (delay < 0) AS impossible,
    count(*) FILTER (delay BETWEEN 0 AND 365) AS within_year,
    (list(delay ORDER BY delay) FILTER (delay >= 0))[(count(*) FILTER (delay >= 0) + 1) // 2] AS median_days,
    (list(delay ORDER BY delay) FILTER (delay >= 0))[(9 * count(*) FILTER (delay >= 0) + 9) // 10] AS p90_days
FROM periods GROUP BY closing_year"""

FILING_FATES = f"""WITH {FILING_TABLES}, {CONTENT_TABLE}
SELECT f.filing_id, u.SIREN, u.year,
    CASE WHEN u.SIREN IS NULL THEN 'bad_key' WHEN first_id < f.filing_id THEN 'duplicate'
         WHEN b.filing_id <> f.filing_id THEN 'outranked' WHEN c.filing_id <> f.filing_id THEN 'other_closing'
         ELSE 'published' END AS fate,
    CASE fate WHEN 'duplicate' THEN first_id WHEN 'outranked' THEN b.filing_id WHEN 'other_closing' THEN c.filing_id
    END AS lost_to
FROM (SELECT first_id, unnest(ids) AS filing_id FROM contents) f
LEFT JOIN usable u ON u.filing_id = f.filing_id
LEFT JOIN best b ON b.SIREN = u.SIREN AND b.date_cloture_exercice = u.date_cloture_exercice
LEFT JOIN company_financials c ON c.SIREN = u.SIREN AND c.year = u.year"""

BEST_FILING_HISTORY = f"""WITH {FILING_TABLES},
beaten AS (
    SELECT own.SIREN, own.date_cloture_exercice, own.filing_id, own.delivered_at AS valid_from,
        min(better.delivered_at) AS valid_to, CASE WHEN isfinite(own.amt_fl) THEN own.amt_fl END AS amt_fl
    FROM usable own
    LEFT JOIN usable better ON better.SIREN = own.SIREN AND better.date_cloture_exercice = own.date_cloture_exercice
        AND (better.type_rank, better.entry_rank, better.filing_id) < (own.type_rank, own.entry_rank, own.filing_id)
    GROUP BY ALL)
SELECT SIREN, date_cloture_exercice,
    row_number() OVER (PARTITION BY SIREN, date_cloture_exercice ORDER BY valid_from)::INT AS version,
    filing_id, valid_from, valid_to, amt_fl
FROM beaten WHERE valid_to IS NULL OR valid_to > valid_from"""

# Common table expression: one row per filing and account, with non-finite amounts set to null.
_CELL_TABLE = """
staged_cells AS (
    SELECT DISTINCT filing_id, upper(name[5:]) AS account_key, CASE WHEN isfinite(filed) THEN filed + 0 END AS amount
    FROM staged_filings UNPIVOT INCLUDE NULLS (filed FOR name IN (COLUMNS('^amt_'))))"""

FILING_CORRECTIONS = f"""WITH {FILING_TABLES}, {_CELL_TABLE},
successions AS (
    SELECT filing_id, SIREN, date_cloture_exercice, lag(filing_id) OVER (
        PARTITION BY SIREN, date_cloture_exercice ORDER BY delivered_at, filing_id) AS previous_filing_id
    FROM usable),
changes AS (
    SELECT s.*, later.account_key, coalesce(later.amount, 0) - coalesce(earlier.amount, 0) AS change
    FROM successions s
    JOIN staged_cells later ON later.filing_id = s.filing_id
    JOIN staged_cells earlier ON earlier.filing_id = s.previous_filing_id AND earlier.account_key = later.account_key)
SELECT filing_id, previous_filing_id, SIREN, date_cloture_exercice, count(*)::INT AS changed_count,
    string_agg(account_key, ',' ORDER BY account_key) AS changed_keys,
    coalesce(sum(change) FILTER (account_key = 'FL'), 0) AS sales_change,
    coalesce(sum(change) FILTER (account_key = 'DI'), 0) AS result_change
FROM changes WHERE change <> 0 GROUP BY ALL"""

COPIED_ACCOUNTS = f"""WITH {FILING_TABLES}, {_CELL_TABLE},
accounts AS (
    SELECT filing_id, list((account_key, amount) ORDER BY account_key) AS amounts
    FROM staged_cells WHERE amount <> 0 GROUP BY filing_id HAVING count(*) >= 10),
grouped AS (
    SELECT SIREN, date_cloture_exercice,
        min(filing_id) OVER same AS group_id, count(DISTINCT SIREN) OVER same AS companies
    FROM usable JOIN accounts USING (filing_id)
    WINDOW same AS (PARTITION BY date_cloture_exercice, amounts))
SELECT group_id, SIREN, date_cloture_exercice, companies, count(*) AS filings
FROM grouped WHERE companies > 1 GROUP BY ALL"""

UNIT_ERROR_SUSPECTS = f"""WITH {FILING_TABLES},
totals AS (SELECT * FROM best WHERE amt_ee > 0 AND isfinite(amt_ee))
SELECT filing_id, SIREN, date_cloture_exercice, amt_ee, usual_total, amt_ee / usual_total AS factor,
    CASE WHEN factor > 1 THEN 'high' ELSE 'low' END AS direction
FROM totals
JOIN (SELECT SIREN, median(amt_ee) AS usual_total FROM totals GROUP BY SIREN HAVING count(*) >= 3) USING (SIREN)
WHERE amt_ee >= 100 * usual_total OR 100 * amt_ee <= usual_total"""

PERIOD_CHAIN_BREAKS = f"""WITH {FILING_TABLES}
SELECT own.filing_id, own.SIREN, own.date_cloture_exercice, own.date_cloture_precedente AS stated_previous,
    past.date_cloture_exercice AS known_previous,
    CASE WHEN stated_previous < known_previous THEN 'overlap' ELSE 'missing_period' END AS problem
FROM best own ASOF JOIN best past ON past.SIREN = own.SIREN AND past.date_cloture_exercice < own.date_cloture_exercice
WHERE stated_previous <> known_previous AND regexp_full_match(stated_previous, '[0-9]{{8}}')
    AND year(try_strptime(stated_previous, '%Y%m%d')) > 0"""

_COMPARABLE = r"nullif(trim(regexp_replace(lower({}), '[\s\v]+', ' ', 'g'), ' '), '')"

INVALID_COMPANY_IDS = f"""WITH {FILING_TABLES},
ids AS (SELECT SIREN, count(*) AS filings FROM usable GROUP BY SIREN),
identities AS (
    SELECT DISTINCT SIREN, filings, code_postal,
        {_COMPARABLE.format("denomination")} AS name, {_COMPARABLE.format("adresse")} AS address
    FROM usable JOIN ids USING (SIREN) WHERE regexp_full_match(SIREN, '[0-9]{{9}}')),
suggestions AS (
    SELECT own.SIREN, first(twin.SIREN ORDER BY twin.filings DESC, twin.SIREN) AS suggested_siren, 'mistyped' AS problem
    FROM identities own JOIN identities twin USING (name)
    WHERE (own.address = twin.address OR own.code_postal = twin.code_postal) AND twin.filings > own.filings
        AND levenshtein(own.SIREN, twin.SIREN) = 1
    GROUP BY own.SIREN
    UNION ALL
    SELECT SIREN, SIREN[:9], 'establishment_id' FROM ids WHERE regexp_full_match(SIREN, '[0-9]{{14}}'))
SELECT own.SIREN, coalesce(problem, 'malformed') AS problem, own.filings, suggested_siren,
    coalesce(meant.filings, 0) AS suggestion_filings
FROM ids own LEFT JOIN suggestions USING (SIREN) LEFT JOIN ids meant ON meant.SIREN = suggested_siren
WHERE suggested_siren IS NOT NULL OR NOT regexp_full_match(own.SIREN, '[0-9]{{9}}')"""

REASSIGN_AGENT_FILINGS = f"""WITH {BOTH_TABLES},
filed AS (SELECT *, {_COMPARABLE.format("denomination")} AS name, nullif(code_postal, '') AS postcode FROM usable),
agents AS (SELECT SIREN FROM filed GROUP BY SIREN HAVING count(DISTINCT name) >= 5),
votes AS (
    SELECT name, postcode, SIREN AS client, count(*) AS votes
    FROM (SELECT SIREN, name, postcode FROM filed
          UNION ALL SELECT SIREN, {_COMPARABLE.format("company_name")}, postcode FROM extract_rows WHERE status = 'ok')
    WHERE regexp_full_match(SIREN, '[0-9]{{9}}') AND SIREN NOT IN (FROM agents) GROUP BY ALL)
SELECT filing_id, SIREN AS agent_siren, date_cloture_exercice,
    first(client ORDER BY votes DESC, client) AS client_siren, coalesce(max(votes), 0) AS witnesses,
    count(client) AS candidate_ids
FROM filed JOIN agents USING (SIREN) LEFT JOIN votes USING (name, postcode) GROUP BY ALL"""

LOCATE_KEYING_ERRORS = """
WITH equations(equation, total, parts) AS (VALUES
    (1, 'CO', 'AA AB CX AF AH AJ AL AN AP AR AT AV AX CS CU BB BD BF BH BL BN BP BR BT BV BX BZ CB CD CF CH CW CM CN'),
    (2, '1A', 'AC CQ AG AI AK AM AO AQ AS AU AW AY CT CV BC BE BG BI BM BO BQ BS BU BW BY CA CC CE CG CI'),
    (3, 'CO', 'EE 1A'),
    (4, 'EE', 'DL DO DR DS DT DU DV DW DX DY DZ EA EB ED'),
    (5, 'FR', 'FL FM FN FO FP FQ'),
    (6, 'GF', 'FS FT FU FV FW FX FY FZ GA GB GC GD GE')),
terms AS (
    SELECT equation, total AS account_key, -1 AS sign FROM equations
    UNION ALL SELECT equation, unnest(string_split(parts, ' ')), 1 FROM equations),
cells AS (
    SELECT filing_id, upper(name[5:]) AS account_key, amount
    FROM (UNPIVOT (SELECT DISTINCT filing_id, COLUMNS('^amt_') FROM staged_filings)
          ON COLUMNS('^amt_') INTO NAME name VALUE amount)
    WHERE isfinite(amount)),
gaps AS (
    SELECT filing_id, equation, sum(sign * amount) AS gap, max(abs(gap)) OVER (PARTITION BY filing_id) AS worst_gap
    FROM cells JOIN terms USING (account_key) GROUP BY filing_id, equation QUALIFY worst_gap > 5000),
trials AS (
    SELECT *, unnest(['extra_digit', 'lost_digit', 'wrong_sign']) AS slip,
        unnest([amount / 10, amount * 10, -amount]) AS suggested
    FROM cells),
cures AS (
    SELECT filing_id, account_key, slip, amount, suggested, count(*) OVER (PARTITION BY filing_id) AS repairs
    FROM trials JOIN gaps USING (filing_id) LEFT JOIN terms USING (equation, account_key)
    GROUP BY filing_id, account_key, slip, amount, suggested
    HAVING max(abs(gap + coalesce(sign, 0) * (suggested - amount))) <= 20)
SELECT DISTINCT filing_id, worst_gap, coalesce(cures.repairs, 0)::INT AS repairs, sole.account_key, sole.slip,
    sole.amount AS filed_amount, sole.suggested AS suggested_amount
FROM gaps LEFT JOIN cures USING (filing_id) LEFT JOIN (FROM cures WHERE repairs = 1) sole USING (filing_id)"""

EXTRACT_UNIT_ERRORS = f"""WITH {BOTH_TABLES}
SELECT SIREN, year, line_id, f._EE AS filed_total, e._EE AS extract_total, e._EE / nullif(f._EE, 0) AS factor,
    e._FL - f._FL AS excess_sales
FROM company_financials f JOIN extract_financials e USING (SIREN, year) WHERE factor BETWEEN 500 AND 2000"""

SOURCE_CONFLICTS = f"""WITH {BOTH_TABLES}
SELECT SIREN, year, source, _DI, C_IS_Sales, C_IS_EBITDA, BS_Actif, C_BS_Net_Debt, source = 'extract' AS wins
FROM (SELECT * FROM extract_financials UNION ALL BY NAME SELECT * FROM company_financials)
QUALIFY count(*) OVER (PARTITION BY SIREN, year) = 2
ORDER BY SIREN, year, source"""

CONFLICT_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY SIREN, year, source)::INT AS place, SIREN, year, source, C_IS_Sales, C_IS_EBITDA
FROM ({SOURCE_CONFLICTS}) QUALIFY place <= 5"""

_RECONCILED = "C_IS_Sales, C_IS_EBITDA, BS_Actif, BS_Passif, C_BS_Net_Debt"

SOURCE_RECONCILIATION = f"""WITH {BOTH_TABLES},
filed_values AS (
    FROM (SELECT SIREN, year, {_RECONCILED} FROM company_financials) UNPIVOT (filed FOR metric IN ({_RECONCILED}))),
supplied_values AS (
    FROM (SELECT SIREN, year, {_RECONCILED} FROM extract_financials) UNPIVOT (supplied FOR metric IN ({_RECONCILED})))
SELECT year, metric, count(filed - supplied) AS both_sources,
    count(*) FILTER (supplied IS NULL) AS filing_only, count(*) FILTER (filed IS NULL) AS extract_only,
    count(*) FILTER (abs(filed - supplied) <= 1) AS agreeing,
    avg(abs(filed - supplied)) AS mean_gap, max(abs(filed - supplied)) AS max_gap
FROM filed_values FULL JOIN supplied_values USING (SIREN, year, metric) GROUP BY year, metric"""

MISSING_CODE_REPORT = f"""WITH {BOTH_TABLES}, {_CELL_TABLE},
staged AS (
    SELECT account_key, count(amount) AS staged_filled, count(*) FILTER (amount <> 0) AS staged_nonzero
    FROM staged_cells GROUP BY account_key),
supplied AS (
    SELECT code AS account_key, count(amount) AS extract_filled, count(*) FILTER (amount <> 0) AS extract_nonzero
    FROM headings
    LEFT JOIN (SELECT unnest(map_keys(amounts)) AS code, unnest(map_values(amounts)) AS amount
               FROM extract_rows WHERE status = 'ok') USING (code)
    WHERE code IS NOT NULL GROUP BY code)
SELECT *, staged_filled + extract_filled IS NOT NULL AS kept_in_merge
FROM staged FULL JOIN supplied USING (account_key)"""

MISSING_YEAR_GAPS = f"""WITH {BOTH_TABLES},
gaps AS (
    SELECT SIREN, year::INT + 1 AS first_missing,
        lead(year::INT) OVER (PARTITION BY SIREN ORDER BY year) - 1 AS last_missing
    FROM company_financials QUALIFY last_missing >= first_missing)
SELECT *, last_missing - first_missing + 1 AS missing_years,
    (SELECT count(*)::INT FROM extract_financials e
     WHERE e.SIREN = gaps.SIREN AND e.year::INT BETWEEN first_missing AND last_missing) AS filled_by_extract
FROM gaps"""

BALANCE_QUALITY_REPORT = f"""WITH {BOTH_TABLES}
SELECT source, year::INT AS year, count(*) AS companies,
    count(*) FILTER (abs(Check_Actf_Passif) > 5) AS sides_off,
    count(*) FILTER (abs(Check_Total_Assets) > 5) AS assets_off,
    count(*) FILTER (abs(Check_Total_L_E) > 5) AS funding_off,
    count(*) FILTER (gap > 5) AS any_off, max(gap) AS worst_gap, first(SIREN ORDER BY gap DESC, SIREN) AS worst_siren
FROM (SELECT *, greatest(abs(Check_Actf_Passif), abs(Check_Total_Assets), abs(Check_Total_L_E)) AS gap
      FROM merged_financials)
GROUP BY ALL"""
