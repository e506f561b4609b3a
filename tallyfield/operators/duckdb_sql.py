"""DuckDB SQL reference implementations of the general operators, used by the tests."""


def histogram_sql(values_query: str, keys: str, bins: int) -> str:
    """Return SQL for an equal-width histogram of a query's ``value`` column."""
    return f"""
WITH observed AS MATERIALIZED ({values_query}),
spans AS (
    SELECT {keys}, if(min(value) = max(value), 0.5, 0) AS margin,
           min(value) - margin AS low, max(value) + margin AS high
    FROM observed GROUP BY {keys}),
edges AS (
    SELECT {keys}, bin, low + bin * ((high - low) / {bins}) AS lower_edge,
           if(bin = {bins - 1}, high, low + (bin + 1) * ((high - low) / {bins})) AS upper_edge
    FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM spans))
SELECT {keys}, bin, lower_edge, upper_edge,
       count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = {bins - 1})) AS n_rows
FROM edges JOIN observed USING ({keys}) GROUP BY ALL"""


def drift_metrics_sql(samples_query: str) -> str:
    """Return SQL for the sample sizes, ``psi`` and ``ks`` of each ``series``.

    ``samples_query`` must have the columns ``series``, ``is_baseline`` and ``value``.
    """
    return f"""
WITH observed AS MATERIALIZED ({samples_query}),
sizes AS (
    SELECT series, count(*) FILTER (is_baseline) AS n_baseline, count(*) FILTER (NOT is_baseline) AS n_current,
           list(value ORDER BY value) FILTER (is_baseline) AS sorted
    FROM observed GROUP BY series),
deciles AS (
    SELECT DISTINCT series, low + (coalesce(high, low) - low) * (tenths % 10 / 10) AS edge
    FROM (SELECT *, sorted[tenths // 10 + 1] AS low, sorted[tenths // 10 + 2] AS high
          FROM (SELECT *, unnest(range(11)) * (n_baseline - 1) AS tenths FROM sizes))),
bins AS (
    SELECT series, if(row_number() OVER rising = 1, '-inf'::DOUBLE, edge) AS low,
           if(lead(edge, 2) OVER rising IS NULL, 'inf'::DOUBLE, lead(edge) OVER rising) AS high,
           count(*) OVER (PARTITION BY series) - 1 AS n_bins
    FROM deciles WINDOW rising AS (PARTITION BY series ORDER BY edge) QUALIFY lead(edge) OVER rising IS NOT NULL),
shares AS (
    SELECT series,
           (count(*) FILTER (is_baseline AND value >= low AND value < high) + 1)
               / (count(*) FILTER (is_baseline) + n_bins) AS p,
           (count(*) FILTER (NOT is_baseline AND value >= low AND value < high) + 1)
               / (count(*) FILTER (NOT is_baseline) + n_bins) AS q
    FROM bins JOIN observed USING (series) GROUP BY series, low, high, n_bins),
gaps AS (
    SELECT series, abs(sum(is_baseline::INT) OVER upto / nullif(n_baseline, 0)
                       - sum((NOT is_baseline)::INT) OVER upto / nullif(n_current, 0)) AS gap
    FROM observed JOIN sizes USING (series) WINDOW upto AS (PARTITION BY series ORDER BY value))
SELECT series, n_baseline, n_current, coalesce(psi, 0) AS psi, ks, coalesce(psi, 0) >= 0.25 AS drifted
FROM sizes LEFT JOIN (SELECT series, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY series) USING (series)
JOIN (SELECT series, max(gap) AS ks FROM gaps GROUP BY series) USING (series)"""


def average_rank_sql(value: str, keys: str) -> str:
    """Return SQL for the rank of ``value`` within ``keys``, giving ties their average rank."""
    tie_count = f"count(*) OVER (PARTITION BY {keys}, {value})"
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {value}) + ({tie_count} - 1) / 2"


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation of two non-null columns, or null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )
