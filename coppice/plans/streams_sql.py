"""DuckDB SQL for the contents of each stream's output table after all input has been processed."""

from coppice.plans.features_sql import (
    CORRECTED_FEATURE_VIEWS,
    INPUT_NAME_LIST,
    INPUTS,
    IS_COMPLETE,
    features_of,
)
from coppice.plans.history_sql import CLASS_METRICS, CONFUSION_COUNTS
from coppice.plans.manifests_sql import RECORD_VIEWS
from coppice.plans.models_sql import (
    PRODUCTION_VERSION,
    REGISTRY_VIEWS,
    build_scores_query,
)
from coppice.plans.serving_sql import RESPONSE_VIEWS, REQUEST_VIEWS

STREAM_MANIFEST_FEATURES = (
    f"WITH {RECORD_VIEWS} {features_of('records', 'line_id, file_name,')}"
)

STREAM_MANIFEST_SCORING = f"""
WITH {RECORD_VIEWS}, {REGISTRY_VIEWS},
wanted AS (
    SELECT *, [{INPUTS}]::DOUBLE[] AS inputs, {PRODUCTION_VERSION}
    FROM ({features_of("records", "line_id, file_name,")}) WHERE {IS_COMPLETE}
)
SELECT passenger_id, label, prediction, probability, model_version, line_id, file_name
FROM ({build_scores_query("wanted", "line_id, file_name, passenger_id, label")}) JOIN versions USING (version_id)"""

STREAM_FEATURE_UPSERT = f"WITH {CORRECTED_FEATURE_VIEWS} SELECT * EXCLUDE (last_change_id), last_change_id FROM corrected"

SHARED_FEATURE_TABLE_JOB = f"""
WITH {RECORD_VIEWS}, {REGISTRY_VIEWS},
deciding AS (
    FROM passenger_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, change_id DESC) = 1
),
upserts AS (FROM deciding WHERE change_kind = 'upsert'),
loaded AS (
    {features_of("passengers", "'base' AS origin, passenger_id AS origin_id,")}
    UNION ALL {features_of("records", "'manifest', line_id,")}
),
shared AS (
    FROM loaded ANTI JOIN deciding USING (passenger_id) UNION ALL {features_of("upserts", "'change', change_id,")}
),
wanted AS (SELECT *, [{INPUTS}]::DOUBLE[] AS inputs, {PRODUCTION_VERSION} FROM shared WHERE {IS_COMPLETE})
SELECT * EXCLUDE (version_id) FROM ({build_scores_query("wanted", "origin, origin_id, passenger_id, label")})"""

STREAM_SCORING_JOB = f"""
WITH {RESPONSE_VIEWS}
SELECT request_id, endpoint_name, model_version, score_status, prediction, probability FROM responses"""

STREAM_ENDPOINT_TRAFFIC = f"""
WITH {REQUEST_VIEWS}
SELECT coalesce(endpoint_name, '(none)') AS endpoint_name,
    date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, count(*) AS request_count,
    count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (received_at > requested_at + INTERVAL 10 MINUTE) AS late_count,
    count(DISTINCT caller_id) AS caller_count
FROM requests GROUP BY 1, 2"""

STREAM_INPUT_PROFILE = f"""
WITH {REQUEST_VIEWS}
SELECT request_date, input_name, count(*) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT request_date, unnest({INPUT_NAME_LIST}) AS input_name, unnest(inputs) AS value FROM requests WHERE is_valid
)
GROUP BY ALL"""

STREAM_SHADOW_SCORING = f"""
WITH {RESPONSE_VIEWS},
shadows AS (FROM versions WHERE has_trees QUALIFY number = max(number) OVER (PARTITION BY model_name)),
shadowed AS (
    SELECT request_id, inputs, shadows.version_id, shadows.model_version AS shadow_version
    FROM answers JOIN shadows USING (model_name) WHERE shadows.version_id <> answers.version_id
)
SELECT endpoint_name, request_date, model_version AS served_version, shadow_version, count(*) AS request_count,
    count(*) FILTER (shadow.prediction > answers.prediction) AS to_positive,
    count(*) FILTER (shadow.prediction < answers.prediction) AS to_negative,
    avg(abs(shadow.probability - answers.probability)) AS mean_abs_gap,
    max(abs(shadow.probability - answers.probability)) AS max_abs_gap
FROM answers JOIN ({build_scores_query("shadowed", "request_id, shadow_version")}) shadow USING (request_id) GROUP BY ALL"""

STREAM_OUTCOME_METRICS = f"""
WITH {RESPONSE_VIEWS},
matched AS (
    SELECT endpoint_name, request_date, prediction, survived AS label
    FROM answers JOIN request_outcomes USING (request_id)
    WHERE survived IN (0, 1) AND reported_at BETWEEN requested_at AND requested_at + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, outcome_id DESC) = 1
),
measured AS (
    SELECT *, {CLASS_METRICS}
    FROM (SELECT endpoint_name, request_date, count(*) AS matches, {CONFUSION_COUNTS} FROM matched GROUP BY ALL)
)
SELECT endpoint_name, request_date, scored_count, coalesce(matches, 0) AS labelled_count, accuracy, precision, recall,
    f1_score
FROM (SELECT endpoint_name, request_date, count(*) AS scored_count FROM answers GROUP BY ALL)
LEFT JOIN measured USING (endpoint_name, request_date)"""
