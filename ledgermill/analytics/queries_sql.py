"""Reference DuckDB SQL for the analytics queries, kept simple and used to cross-check results on small datasets."""

from ledgermill.plans.queries_sql import BOTH_TABLES, FILING_TABLES

# CTEs: "years" holds company-years with an integer year; "trading" holds those with a sector and positive sales.
_YEAR_TABLES = f"""{FILING_TABLES},
years AS (SELECT * REPLACE (year::INT AS year), left(code_activite, 2) AS sector FROM company_financials),
trading AS (SELECT * FROM years WHERE sector IS NOT NULL AND C_IS_Sales > 0)"""

_MERGED_YEAR_TABLES = f"""{BOTH_TABLES},
years AS (SELECT SIREN, year::INT AS year, C_IS_Sales, C_IS_EBITDA FROM merged_financials)"""

FISCAL_YEAR_FINANCIALS = f"""WITH {FILING_TABLES}
SELECT SIREN, year::INT - (date_cloture_exercice[5:6] <= '06')::INT AS fiscal_year, filing_id, date_cloture_exercice,
    C_IS_Sales, C_IS_EBITDA, count(*) OVER (PARTITION BY SIREN, fiscal_year) AS closings,
    filing_id IN (SELECT filing_id FROM company_financials) AS in_calendar_table
FROM best
QUALIFY row_number() OVER (PARTITION BY SIREN, fiscal_year ORDER BY C_IS_Sales DESC, date_cloture_exercice) = 1"""

CALENDARIZED_SALES = f"""WITH {FILING_TABLES},
periods AS (
    SELECT SIREN, try_strptime(date_cloture_exercice, '%Y%m%d') AS closing, amt_fl, try_cast(duree_exercice AS INT) AS n
    FROM best WHERE isfinite(amt_fl) AND regexp_full_match(duree_exercice, '[0-9]{{1,2}}') AND n BETWEEN 1 AND 24),
owned AS (
    SELECT SIREN, closing, amt_fl / n AS share, date_trunc('month', closing) - to_months(back::INT) AS month
    FROM (SELECT *, unnest(range(n)) AS back FROM periods)
    QUALIFY row_number() OVER (PARTITION BY SIREN, month ORDER BY closing DESC) = 1)
SELECT SIREN, year(month)::INT AS calendar_year, count(*)::INT AS months, count(DISTINCT closing)::INT AS periods,
    sum(share) AS calendar_sales, sum(share) * 12 / count(*) AS annualized_sales
FROM owned GROUP BY ALL"""

LATEST_COMPANY_PROFILE = f"""WITH {_YEAR_TABLES}
SELECT SIREN, min(year) AS first_year, max(year) AS last_year, count(*) AS years_filed,
    arg_max(denomination, year) AS denomination, arg_max(code_activite, year) AS code_activite,
    arg_max(code_postal, year) AS code_postal, max(year) FILTER (_FL <> 0) AS sales_year,
    arg_max(C_IS_Sales, year) FILTER (_FL <> 0) AS C_IS_Sales,
    arg_max(C_IS_EBITDA, year) FILTER (_FL <> 0) AS C_IS_EBITDA, arg_max(BS_Equity, year) AS BS_Equity
FROM years GROUP BY SIREN"""

SALES_GROWTH = f"""WITH {_MERGED_YEAR_TABLES}
SELECT own.SIREN, own.year, own.C_IS_Sales,
    max((own.C_IS_Sales - past.C_IS_Sales) / past.C_IS_Sales)
        FILTER (own.C_IS_Sales > 0 AND past.year = own.year - 1) AS growth,
    max(cbrt(own.C_IS_Sales / past.C_IS_Sales) - 1)
        FILTER (own.C_IS_Sales > 0 AND past.year = own.year - 3) AS compound_growth,
    sum(past.C_IS_EBITDA) FILTER (past.year > own.year - 3) / sum(past.C_IS_Sales) FILTER (past.year > own.year - 3)
        AS trailing_margin,
    (count(*) FILTER (past.year > own.year - 3))::INT AS trailing_years
FROM years own LEFT JOIN years past ON past.SIREN = own.SIREN AND past.year <= own.year AND past.C_IS_Sales > 0
GROUP BY ALL"""

FREE_CASH_FLOW = f"""WITH {_YEAR_TABLES}
SELECT own.SIREN, own.year,
    own.C_BS_Working_Capital - past.C_BS_Working_Capital AS working_capital_change,
    own.C_BS_Net_Debt - past.C_BS_Net_Debt AS net_debt_change,
    own.C_BS_Net_Fixed_Assets - past.C_BS_Net_Fixed_Assets + own._GA + own._GB AS investment,
    round(own.C_IS_EBIT * 0.28, 2) AS tax,
    round(own.C_IS_EBITDA - tax - working_capital_change - investment, 2) AS free_cash_flow
FROM years own JOIN years past ON past.SIREN = own.SIREN AND past.year = own.year - 1
WHERE own.BS_Passif > 0 AND past.BS_Passif > 0"""

LOSS_STREAKS = f"""WITH {_YEAR_TABLES},
losses AS (SELECT * FROM years WHERE _DI < 0),
starts AS (
    SELECT SIREN, year FROM losses own ANTI JOIN losses past ON past.SIREN = own.SIREN AND past.year = own.year - 1)
SELECT l.SIREN, s.year AS first_year, max(l.year) AS last_year, sum(_DI) AS total_result,
    arg_max(BS_Equity, l.year) AS closing_equity, max(l.year) = any_value(latest) AS ongoing
FROM losses l
ASOF JOIN starts s ON s.SIREN = l.SIREN AND s.year <= l.year
JOIN (SELECT SIREN, max(year) AS latest FROM years GROUP BY SIREN) c ON c.SIREN = l.SIREN
GROUP BY l.SIREN, s.year HAVING count(*) >= 2"""

SIZE_TRANSITIONS = f"""WITH {_MERGED_YEAR_TABLES},
sized AS (
    SELECT SIREN, year, CASE WHEN C_IS_Sales > 50000 THEN 'large' WHEN C_IS_Sales > 10000 THEN 'medium'
        WHEN C_IS_Sales > 2000 THEN 'small' WHEN C_IS_Sales > 0 THEN 'micro' ELSE 'none' END AS class
    FROM years)
SELECT own.year, own.class AS from_class, coalesce(later.class, 'absent') AS to_class, count(*) AS companies,
    count(*) / sum(count(*)) OVER (PARTITION BY own.year, own.class) AS share
FROM sized own LEFT JOIN sized later ON later.SIREN = own.SIREN AND later.year = own.year + 1
GROUP BY own.year, own.class, later.class"""

ACQUISITION_SCREEN = f"""WITH {_YEAR_TABLES},
latest AS (SELECT * FROM years QUALIFY year = max(year) OVER (PARTITION BY SIREN)),
steady AS (
    SELECT y.SIREN, avg(y.C_IS_EBITDA) AS mean_ebitda
    FROM years y JOIN latest ON latest.SIREN = y.SIREN AND y.year >= latest.year - 2
    WHERE y.C_IS_Sales > 0 AND y.C_IS_EBITDA * 10 >= y.C_IS_Sales
    GROUP BY y.SIREN HAVING count(*) = 3)
SELECT SIREN, year, denomination, code_activite, C_IS_Sales, C_IS_EBITDA, C_BS_Net_Debt, C_BS_Adj_ROCE, mean_ebitda,
    row_number() OVER (ORDER BY year DESC, mean_ebitda DESC, SIREN) AS place
FROM latest JOIN steady USING (SIREN)
WHERE C_IS_Sales BETWEEN 2000 AND 50000 AND C_BS_Net_Debt <= 3 * C_IS_EBITDA"""

SCREEN_BACKTEST = f"""WITH {_YEAR_TABLES},
closings AS (
    SELECT * FROM usable JOIN (SELECT DISTINCT year(delivered_at)::INT AS cutoff_year FROM staged_filings)
        ON year(delivered_at) <= cutoff_year
    QUALIFY row_number() OVER (
        PARTITION BY cutoff_year, SIREN, date_cloture_exercice ORDER BY type_rank, entry_rank, filing_id) = 1),
releases AS (
    SELECT * REPLACE (year::INT AS year) FROM closings
    QUALIFY row_number() OVER (PARTITION BY cutoff_year, SIREN, year ORDER BY _FL DESC, date_cloture_exercice) = 1),
latest AS (SELECT * FROM releases QUALIFY year = max(year) OVER (PARTITION BY cutoff_year, SIREN)),
steady AS (
    SELECT cutoff_year, SIREN, avg(y.C_IS_EBITDA) AS mean_ebitda FROM releases y JOIN latest USING (cutoff_year, SIREN)
    WHERE y.year >= latest.year - 2 AND y.C_IS_Sales > 0 AND y.C_IS_EBITDA * 10 >= y.C_IS_Sales
    GROUP BY ALL HAVING count(*) = 3)
SELECT cutoff_year, l.SIREN, l.year,
    row_number() OVER (PARTITION BY cutoff_year ORDER BY l.year DESC, mean_ebitda DESC, l.SIREN) AS place,
    l.C_IS_Sales, l.C_IS_EBITDA, later.C_IS_Sales AS later_sales, later.C_IS_EBITDA AS later_ebitda,
    CASE WHEN later_sales IS NULL THEN 'absent' WHEN later_sales <= 0 THEN 'no_sales'
         WHEN 10 * later_ebitda >= later_sales THEN 'held' ELSE 'slipped' END AS outcome
FROM latest l JOIN steady USING (cutoff_year, SIREN)
LEFT JOIN years later ON later.SIREN = l.SIREN AND later.year = cutoff_year + 1
WHERE l.C_IS_Sales BETWEEN 2000 AND 50000 AND l.C_BS_Net_Debt <= 3 * l.C_IS_EBITDA"""

COMPARABLE_COMPANIES = f"""WITH {_YEAR_TABLES}
SELECT own.SIREN, own.year,
    row_number() OVER (
        PARTITION BY own.SIREN, own.year ORDER BY abs(peer.C_IS_Sales - own.C_IS_Sales), peer.SIREN)::INT AS place,
    own.sector, peer.SIREN AS peer_siren, peer.C_IS_Sales AS peer_sales,
    abs(peer.C_IS_Sales - own.C_IS_Sales) AS sales_gap, peer.C_IS_EBITDA_Margin AS peer_margin
FROM trading own JOIN trading peer ON peer.sector = own.sector AND peer.year = own.year AND peer.SIREN <> own.SIREN
QUALIFY place <= 5"""

PEER_PERCENTILES = f"""WITH {_YEAR_TABLES}
SELECT SIREN, year, sector, count(*) OVER (PARTITION BY sector, year) AS peers,
    cume_dist() OVER (PARTITION BY sector, year ORDER BY C_IS_Sales) AS sales_percentile,
    cume_dist() OVER (PARTITION BY sector, year ORDER BY C_IS_EBITDA_Margin) AS margin_percentile,
    cume_dist() OVER (PARTITION BY year ORDER BY C_IS_Sales) AS market_percentile
FROM trading"""

_RANKED_TABLES = f"""{_YEAR_TABLES},
ranked AS (
    SELECT sector, year, row_number() OVER largest_first AS place, SIREN, denomination, C_IS_Sales,
        sum(C_IS_Sales) OVER largest_first AS so_far, sum(C_IS_Sales) OVER (PARTITION BY sector, year) AS total
    FROM trading WINDOW largest_first AS (PARTITION BY sector, year ORDER BY C_IS_Sales DESC, SIREN))"""

SECTOR_LEADERS = f"""WITH {_RANKED_TABLES}
SELECT own.sector, own.year, own.place::INT AS place, own.SIREN, own.denomination, own.C_IS_Sales,
    own.C_IS_Sales / own.total AS market_share, past.place::INT AS previous_place
FROM ranked own
LEFT JOIN ranked past ON past.SIREN = own.SIREN AND past.sector = own.sector AND past.year = own.year - 1
WHERE own.place <= 10"""

SECTOR_CONCENTRATION = f"""WITH {_RANKED_TABLES}
SELECT sector, year, count(*) AS companies, total AS total_sales, sum(pow(C_IS_Sales / total, 2)) AS herfindahl,
    sum(C_IS_Sales) FILTER (place <= 4) / total AS top_four_share,
    count(*) FILTER (so_far < total / 2) + 1 AS companies_for_half
FROM ranked GROUP BY sector, year, total"""

SECTOR_BENCHMARKS = f"""WITH {_YEAR_TABLES},
ratios AS (
    SELECT sector, year, ratio, count(*) AS companies, list(value ORDER BY value) AS ascending
    FROM years UNPIVOT (value FOR ratio IN (C_IS_EBITDA_Margin, C_IS_EBIT_Margin, C_IS_NOPAT_Margin, C_BS_Adj_ROCE,
        C_BS_Sales_to_CE, C_BS_Leverage, C_IS_Personnel_to_Sales))
    WHERE sector IS NOT NULL GROUP BY sector, year, ratio)
SELECT sector, year, ratio, companies, ascending[ceil(companies / 4)::INT] AS lower_quartile,
    ascending[ceil(companies / 2)::INT] AS median, ascending[ceil(3 * companies / 4)::INT] AS upper_quartile
FROM ratios"""

SECTOR_REGION_TOTALS = f"""WITH {_YEAR_TABLES},
by_sector AS (SELECT * REPLACE (unnest([coalesce(sector, 'none'), 'all']) AS sector) FROM years),
by_region AS (SELECT *, unnest([coalesce(left(code_postal, 2), 'none'), 'all']) AS region FROM by_sector)
SELECT year, sector, region, count(*) AS companies, sum(C_IS_Sales) AS total_sales, sum(C_IS_EBITDA) AS total_ebitda,
    sum(IS_Costs_Personnal) AS total_personnel, sum(C_BS_Net_Debt) AS total_net_debt,
    total_ebitda / nullif(total_sales, 0) AS ebitda_margin
FROM by_region GROUP BY year, sector, region"""

SECTOR_SALES_BRIDGE = f"""WITH {_YEAR_TABLES}
SELECT sector, year, coalesce(sum(opening), 0) AS opening_sales,
    coalesce(sum(closing) FILTER (opening IS NULL), 0) AS entrant_sales,
    coalesce(sum(opening) FILTER (closing IS NULL), 0) AS leaver_sales,
    coalesce(sum(closing - opening), 0) AS stayer_change, sum(closing) AS closing_sales,
    count(closing - opening) AS stayers
FROM (SELECT SIREN, sector, year, C_IS_Sales AS closing FROM trading)
FULL JOIN (SELECT SIREN, sector, year + 1 AS year, C_IS_Sales AS opening FROM trading) USING (SIREN, sector, year)
GROUP BY sector, year HAVING count(closing) > 0"""

COMPANY_IDENTITY_CLUSTERS = rf"""WITH RECURSIVE {FILING_TABLES},
uses AS (
    SELECT DISTINCT SIREN,
        nullif(trim(regexp_replace(lower(denomination), '[[:space:]]+', ' ', 'g'), ' '), '') AS name,
        nullif(trim(regexp_replace(lower(adresse), '[[:space:]]+', ' ', 'g'), ' '), '') AS address
    FROM usable),
links AS (SELECT DISTINCT one.SIREN AS one, other.SIREN AS other FROM uses one JOIN uses other USING (name, address)),
reach(SIREN, reached) AS (
    SELECT SIREN, SIREN FROM uses
    UNION
    SELECT SIREN, other FROM reach JOIN links ON one = reached)
SELECT SIREN, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY SIREN"""
