"""DuckDB reference queries for testing the modelling jobs that do not need a solver."""

from tallyfield.functions.duckdb_sql import expand_template, with_ctes
from tallyfield.operators.duckdb_sql import correlation, average_rank_sql
from tallyfield.panels.duckdb_sql import PANEL_WITHOUT_BIRTHS, POVERTY_COLUMN_NAMES

_CANDIDATE_FEATURES = (
    "pct_rural omission pct_subsidised facilities_level1 facilities_level2 facilities_level3 facilities_state "
    "delivery_beds adult_icu_beds neonatal_icu_beds delivery_rooms surgery_rooms capacity_score pandemic reform"
)

MODEL_TABLE = with_ctes(
    f"""
SELECT unit, parent, year, half,
       CASE WHEN year <= 2020 THEN 'train' WHEN year = 2021 THEN 'validation' ELSE 'test' END AS split, cases,
       population / 2 AS exposure, ln(greatest(exposure, 1)) AS log_exposure, 1000 * cases / exposure AS rate,
       {expand_template("coalesce(@, median(@::DOUBLE) FILTER (year <= 2020) OVER (), 0) AS @", f"{_CANDIDATE_FEATURES} {POVERTY_COLUMN_NAMES}")}
FROM panel WHERE population > 0 AND cases >= 0""",
    panel=PANEL_WITHOUT_BIRTHS,
)

SMOOTHED_RATES = with_ctes(
    """
SELECT unit, year, half, cases, exposure, rate, m * m / v AS prior_alpha, m / v AS prior_beta,
       1000 * (prior_alpha + cases) / (prior_beta + n) AS smoothed_rate
FROM (SELECT *, avg(cases / n) OVER () AS m,
             greatest(coalesce(var_samp(cases / n) OVER (), 0) - m / avg(n) OVER (), 1e-12) AS v
      FROM (SELECT *, greatest(exposure, 1) AS n FROM modelled))""",
    modelled=MODEL_TABLE,
)

HIGHEST_SMOOTHED_RATES = f"""
SELECT row_number() OVER (ORDER BY smoothed_rate DESC, unit, year, half)::INT AS rank,
       * EXCLUDE (prior_alpha, prior_beta)
FROM ({SMOOTHED_RATES}) QUALIFY rank <= 50"""

COUNT_METRICS = with_ctes(
    f"""
WITH predicted AS (
    SELECT *, coalesce(avg(cases) FILTER (split = 'train') OVER (PARTITION BY unit), 0) AS guess FROM modelled),
rated AS (
    SELECT *, 1000 * cases / greatest(exposure, 1) AS seen, 1000 * guess / greatest(exposure, 1) AS foreseen,
           row_number() OVER (PARTITION BY split ORDER BY seen DESC, unit, year, half) <= 50
           AND row_number() OVER (PARTITION BY split ORDER BY foreseen DESC, unit, year, half) <= 50 AS hit
    FROM predicted WHERE split <> 'train'),
ranks AS (
    SELECT split, {average_rank_sql("seen", "split")} AS x, {average_rank_sql("foreseen", "split")} AS y
    FROM (SELECT split, avg(seen) AS seen, avg(foreseen) AS foreseen FROM rated GROUP BY split, parent))
SELECT split, count(*) AS n_rows, round(avg(abs(seen - foreseen)), 4) AS rate_mae, round(rho, 4) AS spearman,
       round(count(*) FILTER (hit) / least(count(*), 50), 4) AS precision_at_50,
       round(1 - avg((ln(1 + cases) - ln(1 + guess)) ** 2) / nullif(var_pop(ln(1 + cases)), 0), 4) AS log_r2
FROM rated JOIN (SELECT split, {correlation("x", "y")} AS rho FROM ranks GROUP BY split) USING (split)
GROUP BY split, rho""",
    modelled=MODEL_TABLE,
)
