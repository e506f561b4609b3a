"""Point-in-time pool features about a day after the first snapshot. Data at or after the cutoff is excluded."""

from pyspark.sql import DataFrame

from tallyfield.functions.expressions import literal, aliased_exprs, is_in
from tallyfield.functions.numbers import total
from tallyfield.ledger.reserves import (
    AMOUNT_EXPRS,
    IS_SNAPSHOT,
    get_pool_sides,
    with_reserves,
)
from tallyfield.ledger.tables import (
    DEAD_ADDRESS,
    EVENT_COUNTS,
    LOG_POSITION,
    TRANSFER_VALUE,
    ZERO_ADDRESS,
    Ledger,
    deduplicate_log,
    with_token_creation,
)
from tallyfield.operators.intervals import (
    dyadic_intervals_containing,
    dyadic_intervals_in_range,
)
from tallyfield.operators.joins import lookup_join
from tallyfield.operators.ordered import forward_asof_join
from tallyfield.session import concurrently, materialize

BLOCKS_PER_DAY = 6646

_TOKEN_CUTOFF_KEYS = ["token_address", "cutoff_block"]
_CUTOFF_RANGE_COLUMNS = [*_TOKEN_CUTOFF_KEYS, "earliest", "latest"]
_TOKEN_TOTAL_COLUMNS = (
    "n_transfers",
    "n_addresses",
    "issued",
    "destroyed",
    "squared_balances",
)


def compute_pool_cutoffs(
    pools: DataFrame, events: DataFrame, window_blocks: int = BLOCKS_PER_DAY
) -> DataFrame:
    """Return each known pool that has a snapshot, with the ``cutoff_block`` at which its first day ends."""
    cutoff_blocks = (
        events.where(IS_SNAPSHOT)
        .groupBy("pair_address")
        .agg(*aliased_exprs(cutoff_block=f"min(block_number) + {window_blocks}"))
    )
    pool_sides = get_pool_sides(pools).selectExpr(
        "pair_address",
        "token_address",
        "base_side",
        "token_unit",
        "block_number AS opened",
    )
    return materialize(pool_sides.join(cutoff_blocks, "pair_address"))


def compute_early_pool_state(cutoffs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each pool's pre-cutoff event counts by type, and its latest valid snapshot if it had at least two."""
    projected = events.drop(
        "sender", "to_address", "block_timestamp", "transaction_hash"
    )
    with_cutoffs = lookup_join(
        projected, cutoffs.drop("token_address", "opened"), ["pair_address"]
    )
    early_events = with_cutoffs.where("block_number < cutoff_block")
    decoded = with_reserves(
        deduplicate_log(
            early_events,
            ["pair_address", "event_type", "base_side", "token_unit", *AMOUNT_EXPRS],
        )
    )

    snapshot_columns = ("base_reserve", "price", "liquidity")
    is_valid_snapshot = f"{IS_SNAPSHOT} AND valid"
    latest_snapshot = f"max(IF({is_valid_snapshot}, struct({', '.join([*LOG_POSITION, *snapshot_columns])}), NULL))"
    pool_states = decoded.groupBy("pair_address").agg(
        *aliased_exprs(
            **EVENT_COUNTS,
            last=f"IF(count_if({is_valid_snapshot}) >= 2, {latest_snapshot}, NULL)",
        )
    )
    return pool_states.selectExpr(
        "pair_address",
        "syncs AS n_syncs",
        *(f"last.{name}" for name in snapshot_columns),
        "mints",
        "burns",
    )


def _assign_transfers_to_cutoffs(
    token_cutoffs: DataFrame, cutoff_ranges: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Deduplicate transfers and assign each to its token's next ``cutoff_block``, dropping those that have none."""
    projected = transfers.selectExpr(
        *LOG_POSITION, "token_address", "from_address", "to_address", TRANSFER_VALUE
    )
    with_ranges = lookup_join(projected, cutoff_ranges, ["token_address"])
    early_transfers = with_ranges.where("block_number < earliest").selectExpr(
        "*", "earliest AS cutoff_block"
    )
    if not cutoff_ranges.where("earliest < latest").isEmpty():
        between_cutoffs = with_ranges.where(
            "block_number >= earliest AND block_number < latest"
        )
        next_cutoffs = forward_asof_join(
            between_cutoffs,
            token_cutoffs,
            ["token_address"],
            "block_number",
            "cutoff_block",
        )
        early_transfers = early_transfers.unionByName(
            lookup_join(
                between_cutoffs, next_cutoffs, ["token_address", "block_number"]
            )
        )
    return early_transfers.distinct()


def _compute_address_states(early_transfers: DataFrame) -> DataFrame:
    """Return each address's contribution to ``_TOKEN_TOTAL_COLUMNS`` for each ``span`` of cutoffs it is valid for."""
    amount_expr = "IF(from_address = to_address, 0D, value)"
    stack_expr = f"stack(2, from_address, 1, {amount_expr}, 0D, to_address, 0, 0D, {amount_expr})"
    flows = (
        early_transfers.selectExpr(
            *_CUTOFF_RANGE_COLUMNS, f"{stack_expr} AS (address, n_sent, sent, received)"
        )
        .groupBy(*_CUTOFF_RANGE_COLUMNS, "address")
        .agg(
            *aliased_exprs(
                n_sent="sum(n_sent)", sent="sum(sent)", received="sum(received)"
            )
        )
    )
    address_window = "OVER (PARTITION BY token_address, address ORDER BY cutoff_block)"
    running_totals = flows.select(
        *_CUTOFF_RANGE_COLUMNS,
        "address",
        *aliased_exprs(
            **{
                name: f"sum({name}) {address_window}"
                for name in ("n_sent", "sent", "received")
            }
        ),
        *aliased_exprs(
            next_change=f"coalesce(lead(cutoff_block) {address_window}, latest + 1)"
        ),
    )
    return running_totals.select(
        "token_address",
        *aliased_exprs(
            span=f"explode({dyadic_intervals_in_range('cutoff_block - earliest', 'next_change - earliest')})",
            n_transfers="n_sent",
            n_addresses="1",
            issued=f"IF(address = {literal(ZERO_ADDRESS)}, sent, 0)",
            destroyed=f"IF(address = {literal(ZERO_ADDRESS)}, received, 0)",
            squared_balances=f"IF({is_in('address', [ZERO_ADDRESS, DEAD_ADDRESS])}, 0, pow(received - sent, 2))",
        ),
    )


def compute_early_token_state(cutoffs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compute the transfer count, distinct addresses, ``supply`` and holder ``concentration`` per token and cutoff.

    Concentration is the Herfindahl index of the balances, excluding the zero and dead addresses, or 1 when the
    supply is zero. Many pools may trade one token, each with its own cutoff. To avoid a fan-out join of transfers
    to pools, each balance is assigned to the few dyadic block intervals over which it is valid, and each cutoff
    sums the intervals that contain it. Squared balances are never subtracted, so a very large past balance cannot
    cause catastrophic cancellation of the small ones that remain. Window partitions hold at most one row per
    block, regardless of the number of transfers and pools.
    """
    token_cutoffs = cutoffs.select(*_TOKEN_CUTOFF_KEYS).distinct()
    cutoff_ranges = materialize(
        token_cutoffs.groupBy("token_address").agg(
            *aliased_exprs(earliest="min(cutoff_block)", latest="max(cutoff_block)")
        )
    )
    sum_exprs = aliased_exprs(**{name: total(name) for name in _TOKEN_TOTAL_COLUMNS})
    interval_totals = (
        _compute_address_states(
            _assign_transfers_to_cutoffs(token_cutoffs, cutoff_ranges, transfers)
        )
        .groupBy("token_address", "span")
        .agg(*sum_exprs)
    )
    interval_exprs = aliased_exprs(
        span=f"explode({dyadic_intervals_containing('cutoff_block - earliest', 'latest + 1 - earliest')})"
    )
    cutoff_intervals = token_cutoffs.join(cutoff_ranges, "token_address").select(
        *_TOKEN_CUTOFF_KEYS, *interval_exprs
    )
    token_states = (
        cutoff_intervals.join(interval_totals, ["token_address", "span"], "left")
        .groupBy(*_TOKEN_CUTOFF_KEYS)
        .agg(*sum_exprs)
    )
    return token_states.selectExpr(
        *_TOKEN_CUTOFF_KEYS,
        "n_transfers",
        "n_addresses",
        "issued - destroyed AS supply",
        "coalesce(try_divide(squared_balances, pow(issued - destroyed, 2)), 1) AS concentration",
    )


def with_early_token_state(cutoffs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Join the output of :func:`compute_pool_cutoffs` with :func:`compute_early_token_state` for each pool's token."""
    return lookup_join(
        cutoffs, compute_early_token_state(cutoffs, transfers), _TOKEN_CUTOFF_KEYS
    )


def first_day(ledger: Ledger) -> DataFrame:
    """Return pool and token features at each cutoff; ``creation_gap`` counts the blocks from token to pool creation."""
    cutoffs = compute_pool_cutoffs(ledger.pools, ledger.pool_events)
    token_state, pool_state, token_creation = concurrently(
        cutoffs.sparkSession,
        [
            lambda: with_early_token_state(cutoffs, ledger.transfers),
            lambda: materialize(compute_early_pool_state(cutoffs, ledger.pool_events)),
            lambda: with_token_creation(cutoffs, ledger.tokens),
        ],
    )
    creation_gaps = token_creation.selectExpr(
        "pair_address", "opened - token_creation_block AS creation_gap"
    )
    return (
        token_state.join(pool_state, "pair_address")
        .join(creation_gaps, "pair_address")
        .selectExpr(
            *"pair_address token_address cutoff_block".split(),
            *pool_state.columns[1:],
            *"n_transfers n_addresses creation_gap supply concentration".split(),
        )
    )
