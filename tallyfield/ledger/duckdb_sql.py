"""DuckDB reference queries that give the expected output of the ledger jobs in tests."""

from tallyfield.functions.duckdb_sql import (
    expand_template,
    finite_or_null,
    trim_whitespace,
    with_ctes,
    to_utc,
)
from tallyfield.ledger.tables import BASE_COIN, DEAD_ADDRESS, ZERO_ADDRESS
from tallyfield.operators.duckdb_sql import (
    correlation,
    drift_metrics_sql,
    histogram_sql,
)

KEPT_POOLS = f"""
SELECT *, if(lower(token0) = '{BASE_COIN}', 0, 1) AS base_side,
       (SELECT min(token_creation_block) FROM tokens t WHERE lower(t.token_address) = lower(p.token_address))
           AS token_creation_block
FROM pools p QUALIFY row_number() OVER (PARTITION BY pair_address ORDER BY batch_no) = 1"""

MERGED = {
    "kept": KEPT_POOLS,
    "logged": "SELECT DISTINCT * FROM pool_events",
    "moved": "SELECT DISTINCT * FROM transfers",
}

EVENTS_BY_TYPE = expand_template(
    "count(*) FILTER (event_type = '@') AS @s", "sync mint burn"
)

LEDGER_ORPHANS = """
SELECT 'pool_without_token' AS rule, lower(token_address) AS address, count(*) AS n_rows FROM pools
WHERE lower(token_address) NOT IN (SELECT lower(token_address) FROM tokens) GROUP BY ALL
UNION ALL SELECT 'event_without_pool', pair_address, count(*) FROM pool_events
WHERE pair_address NOT IN (SELECT pair_address FROM pools) GROUP BY ALL
UNION ALL SELECT 'transfer_without_pool', token_address, count(*) FROM transfers
WHERE token_address NOT IN (SELECT token_address FROM pools) GROUP BY ALL"""

LEDGER_VALUE_COUNTS = """
SELECT subject, value, count(*) AS n_values, 100 * count(*) / sum(count(*)) OVER (PARTITION BY subject) AS pct
FROM (SELECT 'estrato' AS subject, estrato AS value FROM pools
      UNION ALL SELECT 'event_type', event_type FROM pool_events
      UNION ALL SELECT 'decimals', unnest([token0_decimals, token1_decimals])::TEXT FROM pools)
GROUP BY subject, value"""

_ALL_MONTHS = """(
SELECT unnest(generate_series(date_trunc('month', min(moment)), max(moment), INTERVAL 1 MONTH)) AS first_day FROM dated
) LEFT JOIN dated ON first_day = date_trunc('month', moment) GROUP BY first_day"""

MONTHLY_EVENT_COUNTS = with_ctes(
    f"""
SELECT strftime(first_day, '%Y-%m') AS month, count(moment) AS n_events, min(moment) AS first_time,
       max(moment) AS last_time FROM {_ALL_MONTHS}""",
    **MERGED,
    dated="SELECT TIMESTAMP '2020-06-11' + to_microseconds((block_number - 10000000) * 13200000) AS moment FROM logged",
)

MONTHLY_LEDGER_ACTIVITY = with_ctes(
    f"""
SELECT strftime(first_day, '%Y-%m') AS month, count(DISTINCT pair_address) AS active_pools, {EVENTS_BY_TYPE},
       count(from_address) AS n_transfers, count(batch_no) AS new_pools, count(*) FILTER (estrato = 'alto') AS new_high,
       count(*) FILTER (estrato = 'medio') AS new_medium, count(*) FILTER (estrato = 'bajo') AS new_low
FROM {_ALL_MONTHS}""",
    **MERGED,
    dated=f"""
SELECT {to_utc("block_timestamp")} AS moment, pair_address, event_type FROM logged
UNION ALL BY NAME SELECT {to_utc("block_timestamp")} AS moment, from_address FROM moved
UNION ALL BY NAME SELECT {to_utc("creation_time")} AS moment, batch_no, estrato FROM kept""",
)

TOP_SENDERS = with_ctes(
    f"""
SELECT row_number() OVER (ORDER BY total_value DESC, from_address)::INT AS rank, *
FROM (SELECT from_address, sum(coalesce({finite_or_null("value")}, 0)) AS total_value, count(*) AS n_transfers
      FROM moved GROUP BY from_address)
QUALIFY rank <= 10""",
    **MERGED,
)

_MONTH_SAMPLES = """
SELECT p.month AS series, v.month <> p.month AS is_baseline, value
FROM pairs p JOIN monthly v ON v.month IN (p.month, p.baseline_month)"""

MONTHLY_TRANSFER_DRIFT = with_ctes(
    f"SELECT * EXCLUDE (series) FROM pairs JOIN ({drift_metrics_sql(_MONTH_SAMPLES)}) ON series = month",
    **MERGED,
    monthly=f"SELECT strftime({to_utc('block_timestamp')}, '%Y-%m') AS month, value FROM moved WHERE isfinite(value)",
    pairs="""
SELECT month, lag(month) OVER (ORDER BY month) AS baseline_month FROM (SELECT DISTINCT month FROM monthly)
QUALIFY baseline_month IS NOT NULL""",
)

_LIFE_MEASURES = (
    "active_days lifespan syncs mints burns burn_ratio transfers senders top3"
)

LIFECYCLE_BY_STRATUM = with_ctes(
    f"""
SELECT estrato, count(*) AS n_pools, {expand_template("median(@::DOUBLE) AS @_median", _LIFE_MEASURES)},
       quantile_cont(active_days, 0.9) AS active_days_p90, 100 * avg((last_type = 'burn')::INT) AS terminal_burn_pct
FROM kept LEFT JOIN lives USING (pair_address) LEFT JOIN traffic USING (token_address) GROUP BY estrato""",
    **MERGED,
    lives=f"""
SELECT pair_address, (epoch_us(max(block_timestamp)) - epoch_us(min(block_timestamp))) / 86400e6 AS active_days,
       max(block_number) - min(block_number) AS lifespan, {EVENTS_BY_TYPE},
       burns / nullif(mints + burns, 0) AS burn_ratio, last(event_type ORDER BY block_number, log_index) AS last_type
FROM logged GROUP BY pair_address""",
    traffic="""
SELECT token_address, sum(n) AS transfers, count(*) AS senders, list_sum(list(n ORDER BY n DESC)[:3]) / sum(n) AS top3
FROM (SELECT token_address, count(*) AS n FROM moved GROUP BY token_address, from_address) GROUP BY token_address""",
)


def _hex_amount_sql(text: str) -> str:
    hex_digits = f"nullif(regexp_extract(lower({trim_whitespace(text)}), '^(?:0x)?([0-9a-f]{{1,64}})$', 1), '')"
    words = f"regexp_extract_all(lpad({hex_digits}, 64, '0'), '.{{16}}')"
    return f"list_reduce([('0x' || word)::UBIGINT::DOUBLE FOR word IN {words}], lambda high, low: high * 2 ** 64 + low)"


POOL_RESERVES = with_ctes(
    f"""
SELECT *, coalesce(base_reserve > 0 AND token_reserve > 0, false) AS valid,
       if(valid, base_reserve / token_reserve, NULL) AS price,
       if(valid, base_reserve * token_reserve, NULL) AS liquidity
FROM (SELECT pair_address, block_number, log_index, {_hex_amount_sql("base_hex")} / 1e18 AS base_reserve,
             CASE WHEN decimals BETWEEN 0 AND 255 THEN {_hex_amount_sql("token_hex")} / 10 ** decimals END AS token_reserve
      FROM sided)""",
    **MERGED,
    sided="""
SELECT e.*, if(base_side = 0, amount0_or_reserve0_hex, amount1_or_reserve1_hex) AS base_hex,
       if(base_side = 0, amount1_or_reserve1_hex, amount0_or_reserve0_hex) AS token_hex,
       if(base_side = 0, token1_decimals, token0_decimals) AS decimals
FROM logged e JOIN kept USING (pair_address) WHERE event_type = 'sync'""",
)

DRAWDOWN_RECOVERY = with_ctes(
    """
SELECT pair_address, series, n_points, block_number AS valley_block, peak, value AS valley, final,
       (value - peak) / peak AS drawdown, if(peak = value, 0, (final - value) / (peak - value)) AS recovery
FROM (SELECT *, count(*) OVER own AS n_points, max(value) OVER (own ORDER BY block_number, log_index) AS peak,
             first_value(value) OVER (own ORDER BY block_number DESC, log_index DESC) AS final
      FROM points WINDOW own AS (PARTITION BY pair_address, series))
QUALIFY row_number() OVER (
    PARTITION BY pair_address, series ORDER BY peak - value DESC, block_number, log_index) = 1""",
    points=f"""
SELECT *, unnest(['liquidity', 'price']) AS series, unnest([liquidity, price]) AS value
FROM ({POOL_RESERVES}) WHERE valid""",
)

COLLAPSE_LABELS = with_ctes(
    """
SELECT pair_address, token_address,
       coalesce(l.n_points >= 5 AND 13220488 - last_snapshot > 160000 AND 13220488 - last_transfer > 160000, false)
           AS eligible,
       CASE WHEN eligible AND abs(l.drawdown + 1) <= 1e-9 AND l.recovery <= 0.2 THEN 'drained'
            WHEN eligible AND abs(l.drawdown) <= 1e-9 AND p.drawdown BETWEEN -1 AND -0.9
                 AND p.recovery BETWEEN 0 AND 0.01 THEN 'dumped' ELSE 'none' END AS collapse_type,
       (collapse_type = 'none')::INT AS label
FROM kept
LEFT JOIN (FROM falls WHERE series = 'liquidity') l USING (pair_address)
LEFT JOIN (FROM falls WHERE series = 'price') p USING (pair_address)
LEFT JOIN last_snapshots USING (pair_address) LEFT JOIN last_transfers USING (token_address)""",
    kept=KEPT_POOLS,
    falls=DRAWDOWN_RECOVERY,
    last_snapshots=f"""
SELECT pair_address, max(block_number) AS last_snapshot FROM ({POOL_RESERVES}) WHERE valid GROUP BY 1""",
    last_transfers="SELECT token_address, max(block_number) AS last_transfer FROM transfers GROUP BY 1",
)

_FIRST_DAY = {
    **MERGED,
    "reserves": POOL_RESERVES,
    "cutoffs": """
SELECT pair_address, token_address, min(r.block_number) + 6646 AS cutoff_block,
       k.block_number - token_creation_block AS creation_gap
FROM reserves r JOIN kept k USING (pair_address) GROUP BY ALL""",
    "legs": f"""
SELECT pair_address, unnest([from_address, to_address]) AS address,
       unnest([-1, 1]) * coalesce({finite_or_null("value")}, 0) AS change
FROM cutoffs JOIN moved USING (token_address) WHERE block_number < cutoff_block""",
}

FIRST_DAY_FEATURES = with_ctes(
    f"""
SELECT pair_address, token_address, cutoff_block, syncs AS n_syncs, base_reserve, price, liquidity, mints, burns,
       (SELECT count(*) // 2 FROM legs WHERE legs.pair_address = c.pair_address) AS n_transfers,
       (SELECT count(DISTINCT address) FROM legs WHERE legs.pair_address = c.pair_address) AS n_addresses, creation_gap
FROM cutoffs c
JOIN (SELECT pair_address, {EVENTS_BY_TYPE} FROM cutoffs JOIN logged USING (pair_address)
      WHERE block_number < cutoff_block GROUP BY pair_address) USING (pair_address)
LEFT JOIN (SELECT pair_address, {expand_template("last(@ ORDER BY block_number, log_index) AS @", "base_reserve price liquidity")}
           FROM cutoffs JOIN reserves USING (pair_address) WHERE valid AND block_number < cutoff_block
           GROUP BY pair_address HAVING count(*) >= 2) USING (pair_address)""",
    **_FIRST_DAY,
)

HOLDER_CONCENTRATION = with_ctes(
    f"""
SELECT pair_address, token_address, cutoff_block,
       coalesce(-fsum(change) FILTER (address = '{ZERO_ADDRESS}'), 0) AS supply,
       if(supply = 0, 1, coalesce(sum(change ** 2) FILTER (address NOT IN ('{ZERO_ADDRESS}', '{DEAD_ADDRESS}')), 0)
                         / supply ** 2) AS concentration
FROM cutoffs
LEFT JOIN (SELECT pair_address, address, fsum(change) AS change FROM legs GROUP BY ALL) USING (pair_address)
GROUP BY pair_address, token_address, cutoff_block""",
    **_FIRST_DAY,
)

_FEATURES = "n_syncs base_reserve price liquidity n_transfers n_addresses concentration mints burns creation_gap"

LABELLED_POOL_DATASET = with_ctes(
    f"""
SELECT pair_address, f.token_address, {expand_template("@", _FEATURES)}, label, collapse_type
FROM features f JOIN holders USING (pair_address) JOIN outcomes USING (pair_address)
WHERE base_reserve IS NOT NULL AND creation_gap IS NOT NULL""",
    features=FIRST_DAY_FEATURES,
    holders=HOLDER_CONCENTRATION,
    outcomes=COLLAPSE_LABELS,
)

_POOL_VALUES = f"""
SELECT pair_address, label, unnest([{expand_template("'@'", _FEATURES)}, 'label']) AS feature,
       unnest([{expand_template("@", _FEATURES)}, label]) AS value FROM ({LABELLED_POOL_DATASET})"""

POOL_FEATURE_CORRELATIONS = with_ctes(
    f"""
SELECT a.feature AS variable_a, b.feature AS variable_b, count(*) AS n_pools,
       {correlation("a.value", "b.value")} AS correlation
FROM cells a JOIN cells b USING (pair_address) WHERE a.feature < b.feature GROUP BY a.feature, b.feature""",
    cells=_POOL_VALUES,
)

POOL_FEATURE_HISTOGRAMS = histogram_sql(
    f"SELECT feature, label, sign(value) * ln(1 + abs(value)) AS value FROM ({_POOL_VALUES}) WHERE feature <> 'label'",
    keys="feature, label",
    bins=30,
)

COLLAPSE_ROC_POINTS = with_ctes(
    """
SELECT threshold, count(*) FILTER (label = 0 AND score >= threshold) AS tp,
       count(*) FILTER (label = 1 AND score >= threshold) AS fp, tp / nullif(count(*) FILTER (label = 0), 0) AS tpr,
       fp / nullif(count(*) FILTER (label = 1), 0) AS fpr,
       (SELECT avg((sign(p.score - n.score) + 1) / 2) FROM scored p JOIN scored n ON p.label < n.label) AS auc
FROM (SELECT *, unnest((SELECT list(DISTINCT score) FROM scored)) AS threshold FROM scored) GROUP BY threshold""",
    scored=f"SELECT label, -creation_gap AS score FROM ({LABELLED_POOL_DATASET})",
)
