"""DuckDB reference queries that give the expected results of the analyses in tests."""

from tallyfield.functions.duckdb_sql import expand_template, with_ctes
from tallyfield.ingest.duckdb_sql import TYPED_CASES
from tallyfield.modelling.duckdb_sql import MODEL_TABLE
from tallyfield.operators.duckdb_sql import correlation, histogram_sql, average_rank_sql
from tallyfield.panels.duckdb_sql import (
    PANEL_WITHOUT_BIRTHS,
    POVERTY_COLUMN_NAMES,
    PROVIDER_COLUMN_NAMES,
    WEEKLY_PANEL_WITHOUT_BIRTHS,
)

_UNION = " UNION ALL "


def _top_k_sql(k: int, order_by: str, subquery: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS rank, * FROM ({subquery}) QUALIFY rank <= {k}"


REPEATED_REPORT_KEYS = f"""
SELECT year, week, parent, unit, count(*) AS n_rows FROM ({TYPED_CASES}) GROUP BY ALL HAVING count(*) > 1"""

_FEED_COLUMNS = (
    "event_code event_name week year parent unit parent_name unit_name cases"
)

BRONZE_QUALITY_REPORT = with_ctes(
    f"""
SELECT 'total' AS section, 'rows' AS item, count(*) AS value FROM feed
UNION ALL {expand_template("SELECT 'total', '@s', count(DISTINCT @) FROM feed", "parent unit", _UNION)}
UNION ALL {expand_template("SELECT 'total', 'min_@', min(@) FROM feed", "year week", _UNION)}
UNION ALL {expand_template("SELECT 'total', 'max_@', max(@) FROM feed", "year week", _UNION)}
UNION ALL SELECT 'total', 'repeated_keys', count(*) FROM repeats
UNION ALL {expand_template("SELECT 'nulls', '@', count(*) FROM feed WHERE @ IS NULL", _FEED_COLUMNS, _UNION)}
UNION ALL {expand_template("SELECT 'rows_by_@', @::TEXT, count(*) FROM feed GROUP BY @", "year event_name parent_name", _UNION)}
UNION ALL SELECT 'cases_by_parent_name', parent_name, coalesce(sum(cases), 0)::BIGINT FROM feed GROUP BY parent_name""",
    feed=TYPED_CASES,
    repeats=REPEATED_REPORT_KEYS,
)

CALENDAR_GAPS = with_ctes(
    """
SELECT year, week
FROM (SELECT year, unnest(range(1, 54))::INT AS week
      FROM (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM feed))
ANTI JOIN feed USING (year, week)""",
    feed=TYPED_CASES,
)

LOW_ACTIVITY_UNITS = _top_k_sql(
    30,
    "n_rows, parent_name NULLS LAST, unit_name NULLS LAST, unit NULLS LAST",
    f"SELECT parent_name, unit_name, unit, count(*) AS n_rows FROM ({TYPED_CASES}) GROUP BY ALL HAVING count(*) <= 3",
)

LARGEST_REPORTS = _top_k_sql(
    20,
    f"cases DESC, {expand_template('@ NULLS LAST', 'year week unit parent_name unit_name')}",
    f"SELECT year, week, unit, parent_name, unit_name, cases FROM ({TYPED_CASES}) WHERE cases >= 20",
)

UNIT_TOTALS = f"""
SELECT unit, parent, unit_name, parent_name, population, poverty_total, pct_rural, capacity_score,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths, sum(silent)::BIGINT AS silent_periods
FROM ({PANEL_WITHOUT_BIRTHS}) GROUP BY ALL"""

ANNUAL_CHANGE = f"""
SELECT *, if(year = 2019, 23488, NULL)::BIGINT AS benchmark,
       {expand_template("avg(@) FILTER (year <= 2019) OVER () AS @_baseline", "cases deaths")},
       {expand_template("100 * (@ - @_baseline) / nullif(@_baseline, 0) AS @_change_pct", "cases deaths")}
FROM (SELECT year, {expand_template("sum(@)::BIGINT AS @", "cases deaths")} FROM ({PANEL_WITHOUT_BIRTHS}) GROUP BY year)"""

TOP_PARENTS_BY_VOLUME = _top_k_sql(
    10,
    "cases DESC, parent, parent_name",
    f"""
SELECT parent, parent_name, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths, count(*) AS n_units,
       avg(poverty_total) AS mean_poverty, avg(pct_rural) AS mean_rural
FROM ({UNIT_TOTALS}) GROUP BY ALL""",
)

TOP_PARENTS_BY_RATE = _top_k_sql(
    10,
    "rate DESC, parent, parent_name",
    f"""
SELECT parent, parent_name, sum(cases)::BIGINT AS cases, sum(population)::BIGINT AS population,
       1000 * sum(cases) / (sum(population) / 2) AS rate, avg(poverty_total) AS mean_poverty
FROM ({UNIT_TOTALS}) WHERE population IS NOT NULL GROUP BY ALL HAVING sum(population) > 50000""",
)

STRUCTURAL_CORRELATION = with_ctes(
    _UNION.join(
        f"SELECT '{pair}' AS pair, count(*) AS n_units, {correlation(x, y)} AS correlation "
        f"FROM units WHERE {x} IS NOT NULL"
        for pair, x, y in [
            ("poverty_rate", "poverty_total", "rate"),
            ("rural_rate", "pct_rural", "rate"),
            ("capacity_rate", "capacity_score", "rate"),
            ("poverty_cases", "poverty_total", "cases"),
        ]
    ),
    units=f"SELECT *, 1000 * cases / population AS rate FROM ({UNIT_TOTALS}) WHERE population > 0",
)

SUSPICIOUS_SILENCE = _top_k_sql(
    20,
    "poverty_total DESC, population DESC, unit",
    f"""
SELECT unit, unit_name, parent_name, poverty_total, population, cases
FROM ({UNIT_TOTALS}) WHERE poverty_total >= 70 AND population > 1000 AND cases <= 5""",
)

RATE_BY_CAPACITY_SCORE = f"""
SELECT capacity_score, count(*) AS n_units, sum(cases)::BIGINT AS cases, sum(population)::BIGINT AS population,
       1000 * sum(cases) / sum(population) AS rate
FROM ({UNIT_TOTALS}) WHERE population > 0 GROUP BY ALL"""

WEEKLY_SEASONALITY = f"""
SELECT *, 100 * (mean_cases / nullif(avg(mean_cases) OVER (), 0) - 1) AS deviation_pct,
       coalesce(abs(deviation_pct) > 15, false) AS flagged
FROM (SELECT week, avg(n) AS mean_cases, stddev_samp(n) AS deviation, max(n) AS max_cases
      FROM (SELECT year, week, sum(cases)::BIGINT AS n FROM ({WEEKLY_PANEL_WITHOUT_BIRTHS}) GROUP BY ALL) GROUP BY week)"""

TERRITORIAL_REPORT = _UNION.join(
    f"SELECT '{section}' AS section, {item_column}::TEXT AS item, {value_column}::DOUBLE AS value FROM ({sql})"
    for section, sql, item_column, value_column in [
        ("annual_change", ANNUAL_CHANGE, "year", "cases_change_pct"),
        ("top_parents_by_volume", TOP_PARENTS_BY_VOLUME, "rank", "cases"),
        ("top_parents_by_rate", TOP_PARENTS_BY_RATE, "rank", "rate"),
        ("structural_correlation", STRUCTURAL_CORRELATION, "pair", "correlation"),
        ("suspicious_silence", SUSPICIOUS_SILENCE, "unit", "poverty_total"),
        ("rate_by_capacity_score", RATE_BY_CAPACITY_SCORE, "capacity_score", "rate"),
        ("weekly_seasonality", WEEKLY_SEASONALITY, "week", "deviation_pct"),
    ]
)

TARGET_DIAGNOSTICS = with_ctes(
    """
SELECT *, CASE WHEN dispersion > 1.5 THEN 'negbin' WHEN dispersion < 0.9 THEN 'underdispersed' ELSE 'poisson' END
              AS family,
       100 * exp(-mean) AS poisson_zero_pct,
       CASE WHEN zero_pct > 40 THEN 'inflated' WHEN zero_pct > 25 THEN 'moderate' ELSE 'low' END AS zeros,
       (SELECT count(*) FROM periods p WHERE p.period = s.period AND cases > p75 + 1.5 * (p75 - p50)) AS n_outliers
FROM (SELECT period, count(*) AS n_rows, avg(cases) AS mean, var_samp(cases) AS variance,
             var_samp(cases) / nullif(avg(cases), 0) AS dispersion, max(cases) AS max_cases,
             quantile_cont(cases, 0.5) AS p50, quantile_cont(cases, 0.75) AS p75, quantile_cont(cases, 0.95) AS p95,
             quantile_cont(cases, 0.99) AS p99, quantile_cont(cases, 0.999) AS p999,
             100 * count(*) FILTER (cases = 0) / count(*) AS zero_pct, quantile_cont(rate, 0.99) AS rate_p99,
             count(*) FILTER (rate > 20) AS n_extreme_rates
      FROM periods GROUP BY period) s""",
    periods=f"SELECT unnest([year::TEXT, 'all']) AS period, cases, rate FROM ({MODEL_TABLE})",
)

TARGET_HISTOGRAMS = histogram_sql(
    f"""
SELECT unnest(['cases', 'log_cases', 'clipped_rate']) AS series,
       unnest([cases, ln(1 + cases), least(rate, cap)]) AS value
FROM (SELECT *, quantile_cont(rate, 0.99) OVER () AS cap FROM ({MODEL_TABLE}))""",
    keys="series",
    bins=60,
)

_COVARIATES = f"{POVERTY_COLUMN_NAMES} pct_rural pct_urban omission pct_subsidised pct_contributory pct_exception {PROVIDER_COLUMN_NAMES} pandemic reform"

COVARIATE_VALUES = f"""
SELECT unit, year, half, unnest([{expand_template("'@'", _COVARIATES)}]) AS feature,
       unnest([{expand_template("@::DOUBLE", _COVARIATES)}]) AS value
FROM ({PANEL_WITHOUT_BIRTHS}) WHERE population > 0"""

FEATURE_DIAGNOSTICS = f"""
SELECT feature, count(value) AS n_values, count(DISTINCT value) AS n_distinct,
       100 * (count(*) - count(value)) / count(*) AS missing_pct, avg(value) AS mean, stddev_samp(value) AS deviation,
       min(value) AS minimum, quantile_cont(value, 0.05) AS p5, median(value) AS p50, quantile_cont(value, 0.95) AS p95,
       max(value) AS maximum,
       CASE WHEN n_values < 3 THEN NULL WHEN n_distinct = 1 THEN 0 ELSE round(skewness(value), 3) END AS skew,
       coalesce(abs(skew) > 2, false) AS skewed
FROM ({COVARIATE_VALUES}) GROUP BY feature"""

FEATURE_RANK_CORRELATIONS = with_ctes(
    f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, round({correlation("a.place", "b.place")}, 3) AS rho,
       coalesce(abs(rho) >= 0.85, false) AS redundant
FROM ranks a JOIN ranks b USING (unit, year, half) WHERE a.feature < b.feature GROUP BY a.feature, b.feature""",
    ranks=f"""
SELECT *, {average_rank_sql("filled", "feature")} AS place
FROM (SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS filled FROM ({COVARIATE_VALUES}))""",
)

OUTBREAK_ALERTS = f"""
SELECT unit, year, week, cases, avg(cases) OVER recent AS baseline, stddev_samp(cases) OVER recent AS sigma,
       (cases - baseline) / nullif(sigma, 0) AS severity
FROM ({WEEKLY_PANEL_WITHOUT_BIRTHS})
WINDOW recent AS (PARTITION BY unit ORDER BY year, week ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 7 AND cases > baseline + 3 * sigma + 1e-9"""

REPORTING_PATTERN_CLASSES = with_ctes(
    """
SELECT unit, parent, unit_name, parent_name, population, cases, silent_periods, expected,
       cases / nullif(expected, 0) AS ratio, 2 * (sqrt(greatest(cases, 0)) - sqrt(expected)) AS z_score,
       CASE WHEN silent_periods = 14 THEN 'silent' WHEN ratio < 0.5 AND z_score < -1.96 THEN 'under_reporting'
            WHEN ratio > 2 AND z_score > 1.96 THEN 'over_reporting' ELSE 'adequate' END AS pattern
FROM (SELECT *, if(population > 0, population, NULL) * (
          SELECT sum(cases) / sum(population) FROM units peer
          WHERE peer.bands = u.bands AND peer.unit <> u.unit AND population > 0 AND silent_periods < 14) AS expected
      FROM units u)""",
    units=f"""
SELECT *, [{expand_template("if(@ IS NULL, -1, floor(least(greatest(@, 0), 99) / 25))", "poverty_total pct_rural")}] AS bands
FROM ({UNIT_TOTALS})""",
)
