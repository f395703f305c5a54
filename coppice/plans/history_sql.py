"""DuckDB SQL versions of the queries on archived predictions."""

CLASS_METRICS = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

FAILED_METRICS = """
    list_filter([
        if(accuracy >= min_accuracy, NULL, 'accuracy'), if(precision >= min_precision, NULL, 'precision'),
        if(recall >= min_recall, NULL, 'recall'), if(f1_score >= min_f1_score, NULL, 'f1_score'),
        if(roc_auc >= min_roc_auc, NULL, 'roc_auc')
    ], lambda metric: metric IS NOT NULL)"""


def build_metrics_query(source: str, group_cols: str) -> str:
    """Build a query for the five metrics per group in `source`, computing ROC AUC from the positive-class rank sum."""
    return f"""
    SELECT * EXCLUDE (rank_sum), {CLASS_METRICS},
        (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM (
        SELECT {group_cols}, count(*) AS row_count, {CONFUSION_COUNTS}, sum(mid_rank * label) AS rank_sum
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
            FROM {source} WINDOW by_score AS (PARTITION BY {group_cols} ORDER BY probability)
        )
        GROUP BY {group_cols}
    )"""


HISTORY_VIEWS = f"""
counted AS (
    SELECT DISTINCT * FROM score_history
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
),
metrics AS ({build_metrics_query("counted", "version_id")}),
archived AS (SELECT * FROM (SELECT DISTINCT version_id FROM score_history) LEFT JOIN metrics USING (version_id)),
points AS (
    SELECT *, {CLASS_METRICS} FROM (
        SELECT DISTINCT version_id, dense_rank() OVER above AS point_no, probability AS cutoff,
            (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
            sum(label) OVER whole - tp AS fn, sum(1 - label) OVER whole - fp AS tn
        FROM counted
        WINDOW whole AS (PARTITION BY version_id), above AS (PARTITION BY version_id ORDER BY probability DESC)
    )
)"""

CLASSIFICATION_METRICS = f"WITH {HISTORY_VIEWS} SELECT * EXCLUDE (roc_auc) FROM metrics"

ROC_AUC_BY_VERSION = f"""
WITH {HISTORY_VIEWS} SELECT version_id, tp + fn AS positive_count, fp + tn AS negative_count, roc_auc FROM metrics"""

ROC_CURVE = f"""
WITH {HISTORY_VIEWS}
SELECT version_id, point_no, cutoff, tp, fp, tp / nullif(tp + fn, 0) AS true_positive_rate,
    fp / nullif(fp + tn, 0) AS false_positive_rate
FROM points"""

AVERAGE_PRECISION = f"""
WITH {HISTORY_VIEWS},
steps AS (SELECT *, recall - lag(recall, 1, 0) OVER (PARTITION BY version_id ORDER BY point_no) AS rise FROM points)
SELECT version_id, max((tp + fn) / (tp + fp + fn + tn)) AS positive_share,
    sum(precision * rise) FILTER (tp + fn > 0) AS average_precision, max(f1_score) FILTER (tp + fn > 0) AS best_f1
FROM steps GROUP BY ALL"""

THRESHOLD_SWEEP = f"""
WITH {HISTORY_VIEWS},
tried AS (SELECT version_id, label, probability, unnest(range(101))::INT AS cutoff_percent FROM counted),
decided AS (SELECT *, (probability > cutoff_percent::DOUBLE / 100)::INT AS prediction FROM tried)
SELECT *, {CLASS_METRICS} FROM (SELECT version_id, cutoff_percent, {CONFUSION_COUNTS} FROM decided GROUP BY ALL)"""

CALIBRATION_BINS = f"""
WITH {HISTORY_VIEWS}
SELECT version_id, len(list_filter(range(1, 10), lambda k: k::DOUBLE / 10 <= probability))::INT AS bin_no,
    count(*) AS row_count, avg(probability) AS mean_probability, avg(label) AS observed_rate,
    avg(pow(probability - label, 2)) AS brier_score,
    avg(-ln(greatest(if(label = 1, probability, 1 - probability), 1e-15))) AS mean_log_loss
FROM counted GROUP BY 1, 2"""

METRICS_BY_SEGMENT = f"""
WITH {HISTORY_VIEWS},
traits AS (
    SELECT version_id, label, prediction, probability,
        CASE WHEN p.passenger_id IS NULL THEN 'unknown' WHEN pclass IN (1, 2, 3) THEN pclass::TEXT
            ELSE 'other' END AS class,
        CASE WHEN p.passenger_id IS NULL THEN 'unknown' WHEN sex = 'male' THEN 'male' ELSE 'not_male' END AS gender
    FROM counted c LEFT JOIN passengers p ON p.passenger_id = c.passenger_id
),
levels AS (
    SELECT *, unnest([class, class, 'all', 'all']) AS travel_class, unnest([gender, 'all', gender, 'all']) AS sex_group
    FROM traits
)
SELECT * EXCLUDE (tp, fp, fn, tn) FROM ({build_metrics_query("levels", "version_id, travel_class, sex_group")})"""

PREDICTION_FLIPS = f"""
WITH {HISTORY_VIEWS},
pairs AS (
    SELECT model_name, model_version, version_id, lag(model_version) OVER line AS previous_version,
        lag(version_id) OVER line AS previous_id
    FROM model_versions SEMI JOIN counted USING (version_id)
    WINDOW line AS (PARTITION BY model_name ORDER BY model_version::INT)
),
shared AS (
    SELECT later.*, earlier.prediction <> later.prediction AS flipped,
        abs(earlier.probability - later.probability) AS shift
    FROM pairs JOIN counted later USING (version_id)
    JOIN counted earlier ON earlier.version_id = previous_id AND earlier.passenger_id = later.passenger_id
)
SELECT model_name, model_version, previous_version, count(shift) AS shared_count,
    count(*) FILTER (flipped) AS flipped_count, count(*) FILTER (flipped AND prediction = label) AS fixed_count,
    count(*) FILTER (flipped AND prediction <> label) AS broken_count, avg(shift) AS mean_abs_shift
FROM pairs LEFT JOIN shared USING (version_id) WHERE previous_id IS NOT NULL GROUP BY ALL"""

WORST_ERRORS = f"""
WITH {HISTORY_VIEWS}
SELECT version_id, if(label = 0, 'false_positive', 'false_negative') AS error_kind,
    row_number() OVER (
        PARTITION BY version_id, label ORDER BY if(label = 0, -probability, probability), passenger_id
    )::INT AS error_rank,
    passenger_id, probability, full_name, pclass
FROM counted LEFT JOIN passengers USING (passenger_id) WHERE label <> prediction QUALIFY error_rank <= 20"""

GATE_ALL_PRESETS = f"""
WITH {HISTORY_VIEWS},
judged AS (
    SELECT version_id, env_name, {FAILED_METRICS} AS failed
    FROM (SELECT *, unnest((SELECT list(environments) FROM environments), recursive := true) FROM archived)
)
SELECT version_id, env_name, len(failed) = 0 AS passed, len(failed)::INT AS failed_count,
    coalesce(array_to_string(failed, ','), '') AS failed_metrics
FROM judged"""

GATE_PASSING_CUTOFF = f"""
WITH {HISTORY_VIEWS},
candidates AS (FROM points JOIN model_versions USING (version_id) JOIN environments USING (model_name)),
best AS (
    SELECT *, count(*) OVER (PARTITION BY env_name, model_version) AS qualifying
    FROM candidates
    WHERE accuracy >= min_accuracy AND precision >= min_precision AND recall >= min_recall AND f1_score >= min_f1_score
    QUALIFY row_number() OVER (PARTITION BY env_name, model_version ORDER BY f1_score DESC, cutoff DESC) = 1
)
SELECT env_name, model_version, coalesce(qualifying, 0) AS qualifying_count,
    cutoff, accuracy, precision, recall, f1_score
FROM (SELECT DISTINCT env_name, model_version FROM candidates) LEFT JOIN best USING (env_name, model_version)"""

CHAMPION_REPLAY = f"""
WITH {HISTORY_VIEWS},
judged AS (
    SELECT env_name, model_version, model_version::INT AS number, roc_auc, len({FAILED_METRICS}) = 0 AS passed
    FROM archived JOIN model_versions USING (version_id) JOIN environments USING (model_name)
)
SELECT env_name, model_version, roc_auc, passed,
    (SELECT max(number)::TEXT FROM judged j WHERE j.env_name = me.env_name AND j.passed AND j.number <= me.number)
        AS champion_after,
    coalesce(
        (SELECT max(number) FROM judged j WHERE j.env_name = me.env_name AND j.passed AND j.number <= me.number), number
    )::TEXT AS served_after,
    coalesce(passed AND roc_auc < (
        SELECT max_by(roc_auc, number) FROM judged j
        WHERE j.env_name = me.env_name AND j.passed AND j.number < me.number
    ), false) AS is_regression
FROM judged me"""
