"""DuckDB reference queries that define the expected output of the silver and gold jobs in tests."""

from tallyfield.functions.duckdb_sql import expand_template, with_ctes
from tallyfield.ingest import duckdb_sql as bronze

POVERTY_COLUMN_NAMES = expand_template(
    "poverty_@",
    "total extreme housing services crowding schooling dependency urban rural",
    " ",
)
PROVIDER_COLUMN_NAMES = (
    "facilities facilities_level1 facilities_level2 facilities_level3 facilities_state has_level3 has_level2_or_3 "
    "delivery_beds adult_icu_beds neonatal_icu_beds delivery_rooms surgery_rooms "
    "has_delivery_beds has_adult_icu_beds has_surgery_rooms capacity_score"
)
_BIRTH_CATEGORIES = "under15 15_to_19 from35 four_visits caesarean rural subsidised indigenous afro low_weight preterm"
_REGIME_FLAGS = (
    "(year BETWEEN 2020 AND 2022)::INT AS pandemic, (year >= 2022)::INT AS reform"
)


def _geocoded_reports_sql(feed_sql: str) -> str:
    return f"""
SELECT * REPLACE (if(unit = 94663, 94001, unit) AS unit), if(week <= 26, 1, 2) AS half
FROM ({feed_sql}) WHERE parent NOT IN (0, 1) AND unit % 1000 <> 0"""


GEOCODED_CASES = _geocoded_reports_sql(bronze.TYPED_CASES)

GEOCODED_DEATHS = _geocoded_reports_sql(bronze.TYPED_DEATHS)

UNIT_YEARS = f"SELECT *, unnest(range(2016, 2023))::INT AS year FROM ({bronze.INGEST_AREA_CATALOG})"

BUILD_SILVER_CASES = with_ctes(
    f"""
SELECT unit, r.parent, coalesce(c.unit_name, r.unit_name) AS unit_name,
       coalesce(c.parent_name, r.parent_name) AS parent_name, unit_type, c.unit IS NULL AS orphan, longitude,
       latitude, year, week, half, ceil(week / 13)::BIGINT AS quarter, ceil(week / 4.33)::BIGINT AS month, cases,
       {_REGIME_FLAGS}
FROM reports r LEFT JOIN area_catalog c USING (unit)""",
    reports=GEOCODED_CASES,
    area_catalog=bronze.INGEST_AREA_CATALOG,
)

PANEL_WITHOUT_BIRTHS = with_ctes(
    f"""
SELECT unit, s.parent, s.unit_name, s.parent_name, unit_type, longitude, latitude, year, half,
       coalesce(c.n, 0) AS cases, (c.n IS NULL)::INT AS silent, {_REGIME_FLAGS}, coalesce(d.n, 0) AS deaths,
       coalesce(sum(d.n) OVER whole_year, 0)::BIGINT AS deaths_in_year,
       CASE WHEN sum(c.n) OVER whole_year > 0 THEN 100 * sum(d.n) OVER whole_year / sum(c.n) OVER whole_year END
           AS fatality_pct,
       {expand_template("@", POVERTY_COLUMN_NAMES)}, population, pct_rural, pct_urban, omission,
       enrolled, pct_subsidised, pct_contributory, pct_exception, {expand_template("coalesce(@, 0) AS @", PROVIDER_COLUMN_NAMES)}
FROM spine s LEFT JOIN case_sums c USING (unit, year, half) LEFT JOIN death_sums d USING (unit, year, half)
LEFT JOIN poor USING (unit) LEFT JOIN people USING (unit) LEFT JOIN insured USING (unit)
LEFT JOIN institutions USING (unit) LEFT JOIN equipment USING (unit)
WINDOW whole_year AS (PARTITION BY unit, year)""",
    spine=f"SELECT *, unnest([1, 2]) AS half FROM ({UNIT_YEARS})",
    case_sums=f"SELECT unit, year, half, sum(cases)::BIGINT AS n FROM ({GEOCODED_CASES}) GROUP BY ALL",
    death_sums=f"SELECT unit, year, half, sum(cases)::BIGINT AS n FROM ({GEOCODED_DEATHS}) GROUP BY ALL",
    poor=bronze.INGEST_POVERTY_SHEET,
    people=bronze.INGEST_POPULATION_SHEET,
    insured=bronze.INGEST_ENROLMENT,
    institutions=bronze.INGEST_FACILITIES,
    equipment=bronze.INGEST_CAPACITY,
)

BUILD_HALF_YEAR_PANEL = with_ctes(
    f"""
SELECT p.*, births, births / 2 AS expected_births, 1000 * cases / (births / 2) AS cases_per_1000_births,
       {expand_template("100 * births_@ / births AS pct_births_@", _BIRTH_CATEGORIES)}, mean_age, mean_visits,
       100000 * deaths_in_year / births AS deaths_per_100000_births
FROM panel p LEFT JOIN born USING (unit, year)""",
    panel=PANEL_WITHOUT_BIRTHS,
    born=bronze.INGEST_BIRTHS,
)

WEEKLY_PANEL_WITHOUT_BIRTHS = with_ctes(
    f"""
SELECT unit, parent, unit_name, parent_name, longitude, latitude, s.year, s.week, coalesce(n, 0) AS cases,
       (n IS NULL)::INT AS silent, {_REGIME_FLAGS}
FROM spine s LEFT JOIN case_sums USING (unit, year, week)""",
    spine=f"SELECT *, unnest(range(1, 53))::INT AS week FROM ({UNIT_YEARS})",
    case_sums=f"SELECT unit, year, week, sum(cases)::BIGINT AS n FROM ({GEOCODED_CASES}) GROUP BY ALL",
)

BUILD_WEEKLY_PANEL = with_ctes(
    """
SELECT w.*, births, births / 52 AS expected_births, 1000 * cases / (births / 52) AS cases_per_1000_births
FROM weekly w LEFT JOIN born USING (unit, year)""",
    weekly=WEEKLY_PANEL_WITHOUT_BIRTHS,
    born=bronze.INGEST_BIRTHS,
)

VALIDATE_LAYERS = with_ctes(
    """
SELECT rule, observed::DOUBLE AS observed, threshold::DOUBLE AS threshold, blocking,
       if(rule LIKE '%coverage' OR rule IN ('silver_parents', 'silver_units'), observed >= threshold,
          observed = threshold) AS passed
FROM (
    SELECT 'half_year_rows' AS rule, count(*) AS observed, 14 * (SELECT count(*) FROM units) AS threshold,
           true AS blocking FROM panel
    UNION ALL SELECT 'missing_columns', 0, 0, true
    UNION ALL SELECT 'poverty_coverage', 100 * count(poverty_total) / count(*), 99, true FROM panel
    UNION ALL SELECT 'population_coverage', 100 * count(population) / count(*), 99, true FROM panel
    UNION ALL SELECT 'facility_coverage', 100 * count(*) FILTER (facilities > 0) / count(*), 75, true FROM panel
    UNION ALL SELECT 'negative_rows', count(*), 0, false FROM panel WHERE cases < 0
    UNION ALL SELECT 'silent_conflicts', count(*), 0, false FROM panel WHERE silent = 1 AND cases <> 0
    UNION ALL SELECT 'codes_out_of_range', count(*), 0, false FROM panel WHERE unit < 1000 OR unit > 99999
    UNION ALL SELECT 'weekly_rows', count(*), 364 * (SELECT count(*) FROM units), false FROM weekly
    UNION ALL SELECT 'silver_negative_rows', count(*), 0, false FROM silver WHERE cases < 0
    UNION ALL SELECT 'silver_excluded_rows', count(*), 0, false FROM silver WHERE parent IN (0, 1) OR unit % 1000 = 0
    UNION ALL SELECT 'silver_parents', count(DISTINCT parent), 32, false FROM silver
    UNION ALL SELECT 'silver_units', count(DISTINCT unit), 1100, false FROM silver)""",
    units=bronze.INGEST_AREA_CATALOG,
    panel=PANEL_WITHOUT_BIRTHS,
    weekly=WEEKLY_PANEL_WITHOUT_BIRTHS,
    silver=BUILD_SILVER_CASES,
)

_VOLUME_AGGREGATES = "count(*) AS n_reports, coalesce(sum(cases), 0)::BIGINT AS cases"

MULTI_GRAIN_TOTALS = with_ctes(
    f"""
SELECT unit, year, half, week, 'week' AS grain, {_VOLUME_AGGREGATES} FROM reports GROUP BY unit, year, half, week
UNION ALL SELECT unit, year, half, NULL, 'half', {_VOLUME_AGGREGATES} FROM reports GROUP BY unit, year, half
UNION ALL SELECT unit, year, NULL, NULL, 'year', {_VOLUME_AGGREGATES} FROM reports GROUP BY unit, year""",
    reports=GEOCODED_CASES,
)

CASE_RECONCILIATION = with_ctes(
    f"""
SELECT year, fate, {_VOLUME_AGGREGATES} FROM (
    SELECT *, CASE WHEN year IS NULL THEN 'unreadable_year'
                   WHEN coalesce(parent, 0) = 0 THEN 'unknown_parent' WHEN parent = 1 THEN 'abroad'
                   WHEN coalesce(unit, 0) % 1000 = 0 THEN 'unknown_unit'
                   WHEN if(unit = 94663, 94001, unit) NOT IN (SELECT unit FROM units) THEN 'not_in_catalog'
                   WHEN year NOT BETWEEN 2016 AND 2022 THEN 'outside_study_years'
                   WHEN week BETWEEN 1 AND 52 THEN 'both_panels' ELSE 'half_year_panel_only' END AS fate
    FROM feed)
GROUP BY year, fate""",
    feed=f"SELECT * FROM ({bronze.TYPED_REPORTS}) WHERE event_code = 549",
    units=bronze.INGEST_AREA_CATALOG,
)
