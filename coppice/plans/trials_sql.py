"""DuckDB SQL equivalents of the hyperparameter trial history queries."""

TRIAL_VIEWS = """
trials AS (SELECT DISTINCT * FROM tuning_trials),
finished AS (
    SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY roc_auc DESC, trial_no, trial_id) = 1 AS won,
        max(roc_auc) OVER (PARTITION BY search_id) - roc_auc AS shortfall,
        count(*) OVER (PARTITION BY search_id) AS finished_count
    FROM trials WHERE trial_status = 'ok' AND roc_auc BETWEEN 0 AND 1 AND NOT isnan(roc_auc)
)"""

BEST_TRIAL_PER_SEARCH = f"""
WITH {TRIAL_VIEWS}
SELECT search_id, trial_count, coalesce(finished_count, 0) AS finished_count, trial_id, trial_no, n_estimators,
    max_depth, min_samples_split, roc_auc
FROM (SELECT search_id, count(*) AS trial_count FROM trials GROUP BY ALL)
LEFT JOIN (FROM finished WHERE won) USING (search_id)"""

SETTING_LEADERBOARD = f"""
WITH {TRIAL_VIEWS}
SELECT n_estimators, max_depth, min_samples_split, count(*) AS trial_count, count(DISTINCT search_id) AS search_count,
    count(*) FILTER (won) AS win_count, avg(roc_auc) AS mean_auc, median(shortfall) AS median_shortfall
FROM finished GROUP BY ALL"""

SEARCH_BUDGET_CURVE = f"""
WITH {TRIAL_VIEWS},
bests AS (
    SELECT env_name, search_id, budget, max(roc_auc) FILTER (trial_no <= budget) AS best, max(roc_auc) AS overall
    FROM (SELECT *, unnest(range(1, 31))::INT AS budget FROM finished) GROUP BY ALL
)
SELECT env_name, budget, count(*) AS search_count, avg(best) AS mean_best_auc,
    avg((best = overall)::INT) AS settled_share
FROM bests WHERE best IS NOT NULL GROUP BY ALL"""
