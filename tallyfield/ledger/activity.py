"""Ledger activity aggregated by month, sender and pool stratum."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.functions.calendar import format_month_index, utc_month_index
from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import finite_or_null, rate
from tallyfield.ledger.tables import (
    EVENT_COUNTS,
    STRATA,
    TRANSFER_VALUE,
    deduplicate_pools,
    deduplicate_log,
)
from tallyfield.operators.distribution import (
    value_distribution,
    quantile,
    unpivot_columns,
)
from tallyfield.operators.drift import compare_samples
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.ranking import top_k_per_key, top_k_rows
from tallyfield.operators.series import fill_missing_months
from tallyfield.session import materialize

# A reference block with a known timestamp, and the mean interval between blocks.
ANCHOR_BLOCK = 10_000_000
ANCHOR_TIME = datetime(2020, 6, 11, tzinfo=UTC)
MILLIS_PER_BLOCK = 13_200

_MONTH_EXPR = f"{utc_month_index('block_timestamp')} AS month"
_LIFECYCLE_METRICS = (
    "active_days",
    "lifespan",
    *EVENT_COUNTS,
    "burn_ratio",
    "transfers",
    "senders",
    "top3",
)


def estimate_block_time(block_col: str) -> str:
    """Return a SQL expression that estimates a block's timestamp from its block number."""
    return f"timestamp_millis({int(ANCHOR_TIME.timestamp()) * 1000} + ({block_col} - {ANCHOR_BLOCK}) * {MILLIS_PER_BLOCK})"


def count_events_by_month(events: DataFrame) -> DataFrame:
    """Count pool events per UTC month of their estimated timestamp, including empty months."""
    event_times = deduplicate_log(events, []).select(
        *aliased_exprs(time=estimate_block_time("block_number"))
    )
    monthly_counts = event_times.groupBy(
        *aliased_exprs(month=utc_month_index("time"))
    ).agg(
        *aliased_exprs(
            n_events="count(*)", first_time="min(time)", last_time="max(time)"
        )
    )
    return fill_missing_months(monthly_counts, ["n_events"])


def aggregate_monthly_activity(
    pools: DataFrame, events: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Count active pools, events by type, transfers and new pools by stratum per UTC month, including empty months."""
    event_counts = (
        deduplicate_log(events, [_MONTH_EXPR, "pair_address", "event_type"])
        .groupBy("month")
        .agg(
            *aliased_exprs(active_pools="count(DISTINCT pair_address)", **EVENT_COUNTS)
        )
    )
    transfer_counts = (
        deduplicate_log(transfers, [_MONTH_EXPR])
        .groupBy("month")
        .agg(*aliased_exprs(n_transfers="count(*)"))
    )
    stratum_aggs = {
        f"new_{name}": f"count_if(estrato = {literal(STRATA[name])})"
        for name in reversed(STRATA)
    }
    new_pool_counts = (
        deduplicate_pools(pools)
        .groupBy(*aliased_exprs(month=utc_month_index("creation_time")))
        .agg(*aliased_exprs(new_pools="count(*)", **stratum_aggs))
    )
    monthly_activity = event_counts.join(transfer_counts, "month", "full").join(
        new_pool_counts, "month", "full"
    )
    return fill_missing_months(monthly_activity, monthly_activity.columns[1:])


def get_top_senders(transfers: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` addresses by total value sent across all tokens."""
    by_sender = deduplicate_log(transfers, ["from_address", TRANSFER_VALUE]).groupBy(
        "from_address"
    )
    totals = by_sender.agg(
        *aliased_exprs(total_value="sum(value)", n_transfers="count(*)")
    )
    return top_k_rows(totals, k, [F.desc("total_value"), "from_address"])


def compute_monthly_value_drift(transfers: DataFrame) -> DataFrame:
    """Compute the drift of each month's transfer values against the previous non-empty month."""
    values = deduplicate_log(
        transfers.where(f"{finite_or_null('value')} IS NOT NULL"),
        [_MONTH_EXPR, "value"],
    )
    value_counts = materialize(values.groupBy("month", "value").count())
    # The unpartitioned window is safe because there is only one row per calendar month.
    adjacent_months = (
        value_counts.select("month")
        .distinct()
        .select(
            "month",
            *aliased_exprs(
                earlier="lag(month) OVER (ORDER BY month)",
                later="lead(month) OVER (ORDER BY month)",
            ),
        )
    )
    # Emit each count twice: as the current sample for its own month, and as the baseline for the next.
    stack_expr = "stack(2, month, earlier, 0L, count, later, month, count, 0L)"
    samples = (
        value_counts.join(F.broadcast(adjacent_months), "month")
        .selectExpr(
            "value", f"{stack_expr} AS (month, baseline_month, in_baseline, in_current)"
        )
        .dropna()
    )
    return compare_samples(samples, ["month", "baseline_month"]).select(
        *aliased_exprs(
            month=format_month_index("month"),
            baseline_month=format_month_index("baseline_month"),
        ),
        *"n_baseline n_current psi ks drifted".split(),
    )


def _aggregate_token_activity(transfers: DataFrame) -> DataFrame:
    """Count ``transfers`` and ``senders`` per token, with the top three senders' share of transfers as ``top3``."""
    sender_counts = (
        deduplicate_log(transfers, ["token_address", "from_address"])
        .groupBy("token_address", "from_address")
        .count()
    )
    counts = materialize(sender_counts.drop("from_address"))
    totals = counts.groupBy("token_address").agg(
        *aliased_exprs(transfers="sum(count)", senders="count(*)")
    )
    top_senders = top_k_per_key(counts, ["token_address"], 3, "count DESC")
    top_sender_totals = top_senders.groupBy("token_address").agg(
        *aliased_exprs(by_top3="sum(count)")
    )
    return totals.join(top_sender_totals, "token_address").select(
        *totals.columns, *aliased_exprs(top3="by_top3 / transfers")
    )


def compute_pool_lifecycles(
    pools: DataFrame, events: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each pool's stratum, lifespan, activity, token sender concentration and whether its last event is a burn."""
    timestamped_events = deduplicate_log(
        events, ["pair_address", "event_type", "unix_micros(block_timestamp) AS time"]
    )
    lifecycles = timestamped_events.groupBy("pair_address").agg(
        *aliased_exprs(
            active_days="(max(time) - min(time)) / 86400e6",
            lifespan="max(block_number) - min(block_number)",
            **EVENT_COUNTS,
            burn_ratio=rate(
                EVENT_COUNTS["burns"],
                f"{EVENT_COUNTS['mints']} + {EVENT_COUNTS['burns']}",
            ),
            ends_in_burn="max_by(event_type = 'burn', struct(block_number, log_index))",
        )
    )
    pool_strata = deduplicate_pools(pools).select(
        "pair_address", "token_address", "estrato"
    )
    joined = lookup_join(
        pool_strata, _aggregate_token_activity(transfers), ["token_address"], "left"
    ).join(lifecycles, "pair_address", "left")
    return joined.select("pair_address", "estrato", *_LIFECYCLE_METRICS, "ends_in_burn")


def summarize_lifecycles_by_stratum(lifecycles: DataFrame) -> DataFrame:
    """Summarize :func:`compute_pool_lifecycles` per stratum: exact medians and the percentage of pools ending in a burn."""
    # "ending" is never null, so its row count also gives the number of pools.
    with_ending = lifecycles.select(
        "*", *aliased_exprs(ending="coalesce(int(ends_in_burn), -1)")
    )
    distribution = value_distribution(
        unpivot_columns(with_ending, [*_LIFECYCLE_METRICS, "ending"], keep=["estrato"]),
        ["estrato", "feature"],
    )
    feature_stats = distribution.groupBy("estrato", "feature").agg(
        *aliased_exprs(median=quantile(0.5), p90=quantile(0.9), n="sum(n)"),
        *aliased_exprs(
            pct_ones=rate(
                "sum(IF(value = 1, n, 0))", "sum(IF(value >= 0, n, 0))", per=100
            )
        ),
    )

    def pivot_expr(feature: str, statistic: str) -> str:
        return f"max(IF(feature = {literal(feature)}, {statistic}, NULL))"

    output_stats = [
        ("active_days", "median"),
        ("active_days", "p90"),
        *((name, "median") for name in _LIFECYCLE_METRICS[1:]),
    ]
    return feature_stats.groupBy("estrato").agg(
        *aliased_exprs(n_pools=pivot_expr("ending", "n")),
        *aliased_exprs(
            **{
                f"{name}_{statistic}": pivot_expr(name, statistic)
                for name, statistic in output_stats
            }
        ),
        *aliased_exprs(terminal_burn_pct=pivot_expr("ending", "pct_ones")),
    )
