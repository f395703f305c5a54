"""DuckDB SQL versions of the queries on scoring requests."""

from coppice.plans.features_sql import INPUT_NAME_LIST
from coppice.plans.history_sql import FAILED_METRICS, build_metrics_query
from coppice.plans.models_sql import REGISTRY_VIEWS, build_scores_query
from coppice.plans.splits_sql import SPLIT_VIEWS

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them explicitly outside string literals.
REQUEST_VIEWS = rf"""
objects AS MATERIALIZED (
    SELECT DISTINCT *, make_timestamp(epoch_us(requested_at))::DATE AS request_date,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^[ \t\r\n]*\{{')
            AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN payload END AS object
    FROM scoring_requests
),
numbers AS (
    SELECT *, list_transform({INPUT_NAME_LIST}, lambda name:
        CASE WHEN json_type(object, '$.' || name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(json_extract_string(object, '$.' || name) AS DOUBLE) END
    ) AS inputs
    FROM objects
),
requests AS MATERIALIZED (
    SELECT *,
        list_filter({INPUT_NAME_LIST}, lambda name, place: NOT coalesce(isfinite(inputs[place]), false)) AS faults,
        len(faults) = 0 AS is_valid
    FROM numbers
)"""

RESPONSE_VIEWS = f"""
{REQUEST_VIEWS}, {REGISTRY_VIEWS},
routed AS MATERIALIZED (
    SELECT *, CASE WHEN has_trees IS NOT TRUE THEN 'no_model' WHEN is_valid THEN 'ok'
        ELSE 'bad_payload' END AS score_status
    FROM requests LEFT JOIN serving_endpoints USING (endpoint_name) LEFT JOIN versions USING (model_name, model_version)
),
scorable AS (FROM routed WHERE score_status = 'ok'),
responses AS MATERIALIZED (
    FROM routed LEFT JOIN ({build_scores_query("scorable", "request_id")}) USING (request_id, version_id)
),
answers AS (FROM responses WHERE score_status = 'ok')"""

REQUEST_SIGNATURE_CHECK = f"""
WITH {REQUEST_VIEWS}
SELECT request_id, endpoint_name, caller_id, if(object IS NULL, 'not_an_object', 'bad_inputs') AS problem,
    if(object IS NULL, NULL, array_to_string(faults, ',')) AS bad_inputs
FROM requests WHERE NOT is_valid"""

REQUEST_INPUT_DRIFT = f"""
WITH {REQUEST_VIEWS}, {SPLIT_VIEWS},
base AS (SELECT unnest({INPUT_NAME_LIST}) AS input_name, unnest(inputs) AS value FROM train),
live AS (
    SELECT request_date, unnest({INPUT_NAME_LIST}) AS input_name, unnest(inputs) AS value FROM requests WHERE is_valid
),
deciles AS (
    SELECT input_name, baseline_mean, len(ascending) AS n,
        list_distinct(list_transform(range(1, 10), lambda k: ascending[(k * len(ascending) + 9) // 10])) AS cuts
    FROM (
        SELECT input_name, list(value ORDER BY value) AS ascending, avg(value) AS baseline_mean FROM base GROUP BY ALL
    )
),
base_bins AS (
    SELECT input_name, len(list_filter(cuts, lambda cut: cut < value)) AS bin, count(*) AS base_count
    FROM base JOIN deciles USING (input_name) GROUP BY 1, 2
),
live_bins AS (
    SELECT request_date, input_name, len(list_filter(cuts, lambda cut: cut < value)) AS bin, count(*) AS live_count
    FROM live JOIN deciles USING (input_name) GROUP BY 1, 2, 3
),
days AS (SELECT request_date, input_name, count(*) AS request_count, avg(value) AS live_mean FROM live GROUP BY ALL),
shares AS (
    SELECT *, greatest(coalesce(live_count, 0) / request_count, 0.0001) AS a,
        greatest(coalesce(base_count, 0) / n, 0.0001) AS b
    FROM (SELECT *, unnest(range(len(cuts) + 1)) AS bin FROM days JOIN deciles USING (input_name))
    LEFT JOIN base_bins USING (input_name, bin) LEFT JOIN live_bins USING (request_date, input_name, bin)
)
SELECT request_date, input_name, max(request_count) AS request_count, max(live_mean) AS live_mean,
    max(baseline_mean) AS baseline_mean, sum((a - b) * ln(a / b)) AS stability_index
FROM shares GROUP BY ALL"""

LIVE_GATE = f"""
WITH {RESPONSE_VIEWS},
labelled AS (
    SELECT endpoint_name, date_trunc('week', request_date)::DATE AS week_start,
        survived AS label, prediction, probability
    FROM answers JOIN request_outcomes USING (request_id) WHERE survived IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, outcome_id DESC) = 1
)
SELECT env_name, week_start, row_count AS labelled_count, accuracy, precision, recall, f1_score, roc_auc,
    len({FAILED_METRICS}) = 0 AS passed
FROM ({build_metrics_query("labelled", "endpoint_name, week_start")}) JOIN environments USING (endpoint_name)"""
