"""Decode pool snapshots into reserves, price and liquidity, compute maximum drawdowns, and label collapses."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import literal, aliased_exprs
from tallyfield.functions.numbers import parse_hex_amount
from tallyfield.ledger.tables import BASE_SIDE, LOG_POSITION, deduplicate_pools
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.series import compute_max_drawdowns
from tallyfield.session import concurrently

BASE_DECIMALS = 18
MAX_DECIMALS = 255

# Last block of the study, inactivity period after which a pool is abandoned, and minimum snapshots for a collapse.
STUDY_END_BLOCK = 13_220_488
ABANDONMENT_THRESHOLD_BLOCKS = 160_000
MIN_SNAPSHOTS = 5

COLLAPSED, SURVIVED = 0, 1

IS_SNAPSHOT = "event_type = 'sync'"
AMOUNT_EXPRS = [
    f"{parse_hex_amount(f'amount{side}_or_reserve{side}_hex')} AS amount{side}"
    for side in (0, 1)
]

_SERIES_COLUMNS = ("liquidity", "price")


def get_pool_sides(pools: DataFrame) -> DataFrame:
    """Return deduplicated pools with ``base_side`` and ``token_unit`` (10 to the power of the token's decimals)."""
    decimals_expr = f"IF({BASE_SIDE} = 0, token1_decimals, token0_decimals)"
    unit_expr = f"IF({decimals_expr} BETWEEN 0 AND {MAX_DECIMALS}, double(concat('1e', {decimals_expr})), NULL)"
    return deduplicate_pools(pools).select(
        "*", *aliased_exprs(base_side=BASE_SIDE, token_unit=unit_expr)
    )


def with_reserves(events: DataFrame) -> DataFrame:
    """Add reserves, price and liquidity. Requires the ``AMOUNT_EXPRS`` columns, ``base_side`` and ``token_unit``."""
    scaled = events.select(
        "*",
        *aliased_exprs(
            base_reserve=f"IF(base_side = 0, amount0, amount1) / 1e{BASE_DECIMALS}",
            token_reserve="IF(base_side = 0, amount1, amount0) / token_unit",
        ),
    )
    flagged = scaled.select(
        "*",
        *aliased_exprs(valid="coalesce(base_reserve > 0 AND token_reserve > 0, false)"),
    )
    return flagged.selectExpr(
        "*",
        "IF(valid, base_reserve / token_reserve, NULL) AS price",
        "IF(valid, base_reserve * token_reserve, NULL) AS liquidity",
    )


def extract_snapshots(pools: DataFrame, events: DataFrame) -> DataFrame:
    """Return the deduplicated snapshots of known pools.

    A snapshot is ``valid``, and has a price and liquidity, only if both reserves are positive.
    """
    pool_sides = get_pool_sides(pools).select("pair_address", "base_side", "token_unit")
    decoded = events.where(IS_SNAPSHOT).selectExpr(
        "pair_address", *LOG_POSITION, *AMOUNT_EXPRS
    )
    snapshots = lookup_join(decoded, pool_sides, ["pair_address"]).distinct()
    output_columns = "base_reserve token_reserve valid price liquidity".split()
    return with_reserves(snapshots).select(
        "pair_address", *LOG_POSITION, *output_columns
    )


def compute_pool_drawdowns(pools: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the maximum drawdown of each pool's ``liquidity`` and ``price`` over its valid snapshots."""
    return compute_max_drawdowns(
        extract_snapshots(pools, events).where("valid"),
        ["pair_address"],
        LOG_POSITION,
        _SERIES_COLUMNS,
    )


def unpivot_drawdowns(drawdowns: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`compute_pool_drawdowns` to one row per pool and series."""
    map_entries = ", ".join(f"{literal(name)}, {name}" for name in _SERIES_COLUMNS)
    return drawdowns.selectExpr(
        "pair_address", "n_points", f"explode(map({map_entries})) AS (series, fall)"
    ).selectExpr(
        *"pair_address series n_points".split(),
        "fall.valley_position AS valley_block",
        *(
            f"fall.{name}"
            for name in ("peak", "valley", "final", "drawdown", "recovery")
        ),
    )


def label_pools(
    pools: DataFrame,
    events: DataFrame,
    transfers: DataFrame,
    end_block: int = STUDY_END_BLOCK,
) -> DataFrame:
    """Label each pool 0 if it collapsed and was then abandoned, otherwise 1.

    A pool is 'drained' if it lost virtually all its liquidity and recovered little. It is 'dumped' if liquidity
    held but the price fell by at least 90% without recovering. A pool is ``eligible`` for either only if it has
    ``MIN_SNAPSHOTS`` valid snapshots and both the pool and its token are inactive beyond the abandonment threshold.
    """
    pool_tokens = deduplicate_pools(pools).select("pair_address", "token_address")
    last_transfers = transfers.groupBy("token_address").agg(
        *aliased_exprs(last_transfer="max(block_number)")
    )
    with_transfers, drawdowns = concurrently(
        pools.sparkSession,
        [
            lambda: lookup_join(pool_tokens, last_transfers, ["token_address"], "left"),
            lambda: compute_pool_drawdowns(pools, events),
        ],
    )
    cutoff_block = end_block - ABANDONMENT_THRESHOLD_BLOCKS
    eligible_expr = f"n_points >= {MIN_SNAPSHOTS} AND last_position < {cutoff_block} AND last_transfer < {cutoff_block}"
    collapse_type_expr = """CASE
        WHEN NOT eligible THEN 'none'
        WHEN abs(liquidity.drawdown + 1) <= 1e-9 AND liquidity.recovery <= 0.2D THEN 'drained'
        WHEN abs(liquidity.drawdown) <= 1e-9 AND price.drawdown BETWEEN -1 AND -0.9D
            AND price.recovery BETWEEN 0 AND 0.01D THEN 'dumped'
        ELSE 'none' END"""
    return (
        with_transfers.join(drawdowns, "pair_address", "left")
        .select("*", *aliased_exprs(eligible=f"coalesce({eligible_expr}, false)"))
        .select(
            "pair_address",
            "token_address",
            "eligible",
            *aliased_exprs(collapse_type=collapse_type_expr),
        )
        .select(
            "*",
            *aliased_exprs(
                label=f"IF(collapse_type = 'none', {SURVIVED}, {COLLAPSED})"
            ),
        )
    )
