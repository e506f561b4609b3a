"""Detect sustained breaches on a stream of training runs, with support for arbitrarily late data.

Readings that arrive in order, or nearly so, update each experiment's keyed state (see
:mod:`tallyfield.streaming.breach_state`), and the changed breaches are upserted without reading any history.

A late reading can split, merge or cancel any earlier breach, which bounded state cannot handle. All readings are
therefore also written to a log, bucketed by experiment. Only experiments with a late reading are *replayed*: their
buckets are read and their breaches are recomputed from the earliest affected time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfield.experiments.breaches import IS_SCORED_RUN, find_breaches
from tallyfield.experiments.gates import GateLimits
from tallyfield.functions.expressions import aliased_exprs, is_in
from tallyfield.operators.joins import lookup_join
from tallyfield.session import concurrently, materialize
from tallyfield.sources.documents import exists, read_document, write_document
from tallyfield.sources.keyed_table import KeyedTable
from tallyfield.streaming.breach_state import (
    BREACH,
    CONTINUED,
    REPLAY,
    WITHDRAWN,
    stream_breach_changes,
)
from tallyfield.streaming.runner import StreamJob

LOG_BUCKETS = 16

_KEY = ["experiment_id", "breach_start"]
_FOUND = [*_KEY, "breach_end", "lowest_level"]
_SCHEMA = "experiment_id BIGINT, breach_start TIMESTAMP, fired_at TIMESTAMP, breach_end TIMESTAMP, lowest_level DOUBLE"
# A breach withdrawn by a late run stays in the table as a tombstone: a row with only its key set.
_STANDS = "lowest_level IS NOT NULL"


def _compute_replay_starts(
    requested_starts_df: DataFrame, known: DataFrame
) -> DataFrame:
    """Return each experiment's ``restart`` time, moved back to the start of any breach that contains it."""
    affected_df = lookup_join(known, requested_starts_df, ["experiment_id"]).where(
        "breach_end IS NULL OR breach_end >= restart"
    )
    candidates_df = requested_starts_df.union(
        affected_df.select("experiment_id", "breach_start")
    )
    return materialize(
        candidates_df.groupBy("experiment_id").agg(
            *aliased_exprs(restart="min(restart)")
        )
    )


def _get_replay_readings(log: DataFrame, replay_starts_df: DataFrame) -> DataFrame:
    """Return the readings from each replay start onwards, collapsing earlier ones to the latest per family."""
    clamped_df = lookup_join(log, replay_starts_df, ["experiment_id"]).selectExpr(
        "*", "greatest(end_time, restart) AS time"
    )
    latest_df = clamped_df.groupBy("experiment_id", "family", "status", "time").agg(
        *aliased_exprs(
            test_spearman="max(struct(end_time, test_spearman)).test_spearman"
        )
    )
    return latest_df.withColumnRenamed("time", "end_time")


def _replay(
    requests_df: DataFrame, history_df: DataFrame, known: DataFrame, limit: float
) -> DataFrame:
    """Recompute breaches from the history, and return those that are new, changed or withdrawn."""
    replay_starts_df = _compute_replay_starts(
        requests_df.selectExpr("experiment_id", "breach_start AS restart"), known
    )
    old_df = (
        lookup_join(known, replay_starts_df, ["experiment_id"])
        .where("breach_start >= restart")
        .select(*_FOUND)
    )
    new_df = materialize(
        find_breaches(_get_replay_readings(history_df, replay_starts_df), limit).select(
            *_FOUND
        )
    )
    withdrawn_df = old_df.select(*_KEY).join(new_df, _KEY, "left_anti")
    return new_df.subtract(old_df).unionByName(withdrawn_df, allowMissingColumns=True)


def _resume(continued_df: DataFrame, known: DataFrame) -> DataFrame:
    """Merge subsequent updates into the stored breaches that a replay left open."""
    open_df = known.where("breach_end IS NULL").selectExpr(
        *_KEY, "lowest_level AS lowest_before"
    )
    joined_df = continued_df.drop("breach_start").join(open_df, "experiment_id")
    return joined_df.select(
        *_KEY,
        "breach_end",
        *aliased_exprs(lowest_level="least(lowest_level, lowest_before)"),
    )


def update_breach_alerts(
    job: StreamJob,
    limit: float = GateLimits.min_spearman,
    min_duration: timedelta = timedelta(minutes=30),
    n_buckets: int = LOG_BUCKETS,
    grace: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Update and return the breaches where an experiment's best current score stayed below ``limit`` for ``min_duration``.

    Shorter and open breaches are stored too, with the time at which they would fire; an open breach lasts until the
    latest end time seen. ``n_buckets`` is fixed when the log is created. ``grace`` is how far out of order a reading
    may be without triggering a replay; it never affects the result.
    """
    spark = job.spark
    log_path = f"{job.target}/readings"
    state_path = f"{job.target}/state.json"
    breach_table = KeyedTable(spark, f"{job.target}/table", _SCHEMA, _KEY)
    state = (
        read_document(spark, state_path)
        if exists(spark, state_path)
        else {"n_buckets": n_buckets, "now": None}
    )
    bucket_expr = f"pmod(xxhash64(experiment_id), {state['n_buckets']})"
    fired_at = F.expr(
        f"IF({_STANDS}, breach_start + make_dt_interval(0, 0, 0, {min_duration.total_seconds()}), NULL)"
    )
    runs_df = job.read("model_runs").select(
        "experiment_id", "family", "status", "end_time", "test_spearman"
    )

    def log_readings(batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.where(IS_SCORED_RUN).selectExpr(
            *runs_df.columns, f"{bucket_expr} AS bucket", f"{batch_id} AS batch"
        )
        writer = bucketed_df.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            log_path,
            mode="overwrite",
            partitionBy=["bucket", "batch"],
            compression="zstd",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        replay_buckets_expr = (
            f"collect_set(IF(change = '{REPLAY}', {bucket_expr}, NULL))"
        )
        summary_df = batch_df.selectExpr(
            "max(unix_micros(end_time))", "collect_set(change)", replay_buckets_expr
        )
        (max_time, change_types, replay_buckets), _ = concurrently(
            spark, [summary_df.first, lambda: log_readings(batch_df, batch_id)]
        )
        state["now"] = max({state["now"], max_time} - {None}, default=None)
        write_document(spark, state_path, state)

        changes_df = batch_df.where(is_in("change", [BREACH, WITHDRAWN])).select(
            *_FOUND
        )
        existing_df = (
            breach_table.read(before=batch_id).where(_STANDS)
            if {CONTINUED, REPLAY} & set(change_types)
            else None
        )
        if CONTINUED in change_types:
            changes_df = changes_df.union(
                _resume(batch_df.where(f"change = '{CONTINUED}'"), existing_df)
            )
        if REPLAY in change_types:
            reader = spark.read.schema(runs_df.schema).option(
                "recursiveFileLookup", True
            )
            history_df = reader.parquet(
                *(f"{log_path}/bucket={bucket}" for bucket in replay_buckets)
            )
            changes_df = changes_df.union(
                _replay(
                    batch_df.where(f"change = '{REPLAY}'"),
                    history_df,
                    existing_df,
                    limit,
                )
            )
        if change_types:
            breach_table.upsert(changes_df.withColumn("fired_at", fired_at), batch_id)

    job.catch_up(
        runs_df.unionByName(
            stream_breach_changes(runs_df, limit, grace), allowMissingColumns=True
        ),
        process_batch,
    )
    effective_end = F.coalesce(
        "breach_end", F.timestamp_micros(F.lit(state["now"]).cast("long"))
    )
    return breach_table.read().where(F.col("fired_at") <= effective_end)
