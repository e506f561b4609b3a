import math
import random
from datetime import UTC, datetime, timedelta

from tallyfield.experiments.breaches import find_breaches
from tests.support import make_raw_table

START = datetime(2023, 3, 1, tzinfo=UTC)
VALID_RUN = {
    "status": "FINISHED",
    "family": "glm_negbin",
    "dataset_cycle": "monday",
    "start_time": START,
    "val_spearman": 0.8,
    "test_spearman": 0.7,
    "test_precision": 0.2,
    "test_mae": 0.5,
    "test_r2": 0.4,
}


def make_run_log(spark, experiments):
    """Build a run log where ``experiments[n]`` lists the runs of experiment n as overrides of ``VALID_RUN``."""
    rows = [
        VALID_RUN
        | {"experiment_id": experiment_id, "run_id": f"{experiment_id}-{index}"}
        | overrides
        for experiment_id, runs in enumerate(experiments)
        for index, overrides in enumerate(runs)
    ]
    return make_raw_table(spark, "model_runs", rows)


def test_breaches_match_sequential_reference(spark, any_size):
    rng = random.Random(9)
    readings = [
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(150), family, rng.random() * 0.4)
        for family in rng.choices("abcd", [20, 20, 5, 1], k=500)
    ] + [(0, -1, "steady", 0.2)]
    expected = []
    for experiment_id in range(3):
        latest_scores, open_breach = {}, None
        for minute in sorted({row[1] for row in readings if row[0] == experiment_id}):
            latest_scores |= dict(
                sorted(
                    row[2:] for row in readings if row[:2] == (experiment_id, minute)
                )
            )
            best_score = max(latest_scores.values())
            if best_score < 0.3 and open_breach is None:
                expected.append(
                    open_breach := [experiment_id, minute, None, best_score]
                )
            elif best_score < 0.3:
                open_breach[3] = min(open_breach[3], best_score)
            elif open_breach:
                open_breach[2], open_breach = minute, None

    runs = [
        VALID_RUN
        | {
            "experiment_id": experiment_id,
            "end_time": START + timedelta(minutes=minute),
            "family": family,
            "test_spearman": score,
        }
        for experiment_id, minute, family, score in readings
    ]
    minute_exprs = (
        f"(unix_seconds({column}) - {int(START.timestamp())}) DIV 60"
        for column in ("breach_start", "breach_end")
    )
    breaches_df = find_breaches(make_raw_table(spark, "model_runs", runs), limit=0.3)
    actual_df = breaches_df.selectExpr("experiment_id", *minute_exprs, "lowest_level")
    assert sorted(map(list, actual_df.collect())) == expected
