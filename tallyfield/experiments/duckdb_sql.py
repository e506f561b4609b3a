"""DuckDB reference queries used to test the run log jobs."""

from tallyfield.functions.duckdb_sql import finite_or_null

QUALITY_GATES = f"""
SELECT experiment_id, dataset_cycle, count(*) OVER report AS n_runs, run_id AS best_run_id, family AS best_family,
       score AS best_spearman, max(coalesce({finite_or_null("test_precision")}, 0)) OVER report AS best_precision,
       score >= 0.3 AS spearman_ok, best_precision >= 0.08 AS precision_ok,
       coalesce({finite_or_null("test_r2")} > 0, false) AS r2_ok,
       coalesce(abs({finite_or_null("val_spearman")} - score) <= 0.2, true) AS gap_ok,
       bool_and(coalesce(isfinite(test_mae), false)) OVER report AS mae_ok,
       spearman_ok AND precision_ok AND r2_ok AND gap_ok AND mae_ok AS passed
FROM (SELECT *, coalesce({finite_or_null("test_spearman")}, 0) AS score FROM model_runs)
WHERE status = 'FINISHED' AND dataset_cycle IS NOT NULL
WINDOW report AS (PARTITION BY experiment_id, dataset_cycle)
QUALIFY row_number() OVER (report ORDER BY score DESC, start_time, run_id) = 1"""

PROMOTION_DECISION = f"""
WITH champions AS (
    SELECT experiment_id, run_id AS previous_run_id, {finite_or_null("test_spearman")} AS previous_score
    FROM model_runs WHERE champion_since IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY champion_since DESC, run_id) = 1),
candidates AS (
    SELECT experiment_id, run_id AS new_run_id, test_spearman AS new_score
    FROM model_runs WHERE status = 'FINISHED' AND family IN ('glm_negbin', 'boost_poisson') AND isfinite(test_spearman)
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY test_spearman DESC, start_time DESC, run_id) = 1)
SELECT *, coalesce(new_score >= 0.65 OR new_score >= 0.95 * previous_score, false) AS promoted,
       CASE WHEN new_run_id IS NULL THEN 'no_candidates_found'
            WHEN previous_score IS NULL THEN if(promoted, 'first_champion', 'first_champion_rejected')
            ELSE if(promoted, 'gate_pass', 'gate_fail') END AS reason,
       if(promoted, new_run_id, previous_run_id) AS champion_run_id
FROM (SELECT DISTINCT experiment_id FROM model_runs)
LEFT JOIN champions USING (experiment_id) LEFT JOIN candidates USING (experiment_id)"""
