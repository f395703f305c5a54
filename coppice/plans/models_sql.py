"""DuckDB SQL versions of the queries on saved models."""

from coppice.plans.features_sql import (
    CORRECTED_FEATURE_VIEWS,
    INPUT_NAME_LIST,
    INPUTS,
    IS_COMPLETE,
    features_of,
)
from coppice.plans.history_sql import FAILED_METRICS, build_metrics_query
from coppice.plans.splits_sql import SPLIT_VIEWS


def build_votes_query(source: str, key_cols: str) -> str:
    """Build a query for each tree's `vote` per row of `source`, which needs `version_id`, `inputs` and `key_cols`."""
    return f"""
    WITH RECURSIVE asked AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source}),
    walk AS (
        SELECT row_no, tree_id, 0 AS position FROM asked JOIN forest_trees USING (version_id)
        UNION ALL
        SELECT row_no, tree_id, if(inputs[input_no] <= threshold, left_pos, right_pos)
        FROM walk JOIN nodes USING (tree_id, position) JOIN asked USING (row_no) WHERE feature IS NOT NULL
    )
    SELECT {key_cols}, asked.version_id, tree_rank, class1_share AS vote
    FROM walk JOIN nodes USING (tree_id, position) JOIN asked USING (row_no) WHERE feature IS NULL"""


def build_scores_query(source: str, key_cols: str) -> str:
    """Build a query for the `probability` and `prediction` of each row of `source`."""
    return f"""
    SELECT {key_cols}, version_id, (sum(vote) / count(*) > 0.5)::INT AS prediction, sum(vote) / count(*) AS probability
    FROM ({build_votes_query(source, key_cols)}) GROUP BY ALL"""


REGISTRY_VIEWS = f"""
nodes AS MATERIALIZED (
    SELECT *, list_position({INPUT_NAME_LIST}, feature) AS input_no
    FROM (
        SELECT version_id, tree_id, tree_rank, generate_subscripts(nodes, 1) - 1 AS position,
            unnest(nodes, recursive := true)
        FROM (SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY tree_no) AS tree_rank FROM forest_trees)
    )
),
versions AS (
    SELECT version_id, model_name, model_version, model_version::INT AS number,
        coalesce(list_contains(aliases, 'Champion'), false) AS is_champion,
        version_id IN (SELECT version_id FROM forest_trees) AS has_trees
    FROM model_versions
),
newest AS (FROM versions QUALIFY number = max(number) OVER (PARTITION BY model_name)),
choices AS (
    SELECT *, CASE WHEN pinned_version IS NOT NULL THEN 'pinned' WHEN is_champion THEN 'champion'
        ELSE 'latest' END AS chosen_by
    FROM environments JOIN versions USING (model_name) WHERE pinned_version IS NULL OR pinned_version = model_version
    QUALIFY row_number() OVER (PARTITION BY env_name ORDER BY is_champion DESC, number DESC) = 1
)"""

MODEL_VIEWS = f"""
{SPLIT_VIEWS}, {REGISTRY_VIEWS},
test_by_version AS (SELECT *, unnest((SELECT list(version_id) FROM versions WHERE has_trees)) AS version_id FROM test),
test_scores AS ({build_scores_query("test_by_version", "passenger_id, label")}),
test_metrics AS ({build_metrics_query("test_scores", "version_id")})"""

PRODUCTION_VERSION = (
    "(SELECT version_id FROM choices WHERE env_name = 'prod') AS version_id"
)

VALIDATION_JOB = f"""
WITH {MODEL_VIEWS},
lines AS (
    SELECT env_name, unnest(['accuracy', 'precision', 'recall', 'f1_score', 'roc_auc']) AS metric, model_version,
        unnest([accuracy, precision, recall, f1_score, roc_auc]) AS metric_value,
        unnest([min_accuracy, min_precision, min_recall, min_f1_score, min_roc_auc]) AS threshold,
        len({FAILED_METRICS}) = 0 AS promoted
    FROM environments JOIN newest USING (model_name) LEFT JOIN test_metrics USING (version_id) WHERE has_trees
)
SELECT * EXCLUDE (promoted), coalesce(metric_value >= threshold, false) AS passed, promoted FROM lines"""

DEPLOYMENT_JOB = f"""
WITH {REGISTRY_VIEWS},
deployed AS (FROM choices QUALIFY row_number() OVER (PARTITION BY endpoint_name ORDER BY env_name) = 1)
SELECT endpoint_name, model_name, model_version, 'Small' AS workload_size, true AS scale_to_zero, chosen_by,
    if(endpoint_name IN (SELECT endpoint_name FROM serving_endpoints), 'updated', 'created') AS deploy_action
FROM deployed
UNION ALL BY NAME
SELECT *, 'untouched' AS deploy_action FROM serving_endpoints ANTI JOIN deployed USING (endpoint_name)"""

BULK_SCORING_JOB = f"""
WITH {MODEL_VIEWS},
wanted AS (SELECT *, unnest((SELECT list(DISTINCT version_id) FROM choices)) AS version_id FROM complete)
SELECT env_name, passenger_id, model_version, label, prediction, probability
FROM ({build_scores_query("wanted", "passenger_id, label")}) JOIN choices USING (version_id)"""

PREDICTIONS_UPSERT = f"""
WITH {MODEL_VIEWS}, {CORRECTED_FEATURE_VIEWS},
wanted AS (
    SELECT now.*, {PRODUCTION_VERSION}, now.inputs IS DISTINCT FROM complete.inputs AS rescored
    FROM (SELECT *, [{INPUTS}]::DOUBLE[] AS inputs FROM corrected WHERE {IS_COMPLETE}) now
    LEFT JOIN complete USING (passenger_id)
)
SELECT passenger_id, label, prediction, probability, rescored
FROM ({build_scores_query("wanted", "passenger_id, label, rescored")})"""

EVALUATE_STORED_VERSIONS = f"""
WITH {MODEL_VIEWS}
SELECT model_name, model_version, row_count AS test_rows, accuracy, precision, recall, f1_score, roc_auc,
    row_number() OVER (PARTITION BY model_name ORDER BY roc_auc DESC NULLS LAST, number)::INT AS auc_rank, is_champion
FROM test_metrics JOIN versions USING (version_id)"""

CHAMPION_VS_CHALLENGER = f"""
WITH {MODEL_VIEWS},
champions AS (FROM versions WHERE is_champion QUALIFY number = max(number) OVER (PARTITION BY model_name)),
placed AS MATERIALIZED (
    SELECT *, prediction = label AS is_right,
        (rank() OVER among_all + count(*) OVER among_all - rank() OVER in_class - count(*) OVER in_class) / 2
        / nullif(count(*) OVER (PARTITION BY version_id) - count(*) OVER (PARTITION BY version_id, label), 0)
        AS others_below
    FROM test_scores
    WINDOW among_all AS (PARTITION BY version_id ORDER BY probability),
        in_class AS (PARTITION BY version_id, label ORDER BY probability)
)
SELECT model_name, champions.model_version AS champion_version, newest.model_version AS challenger_version,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_champion_right,
    count(*) FILTER (NOT a.is_right AND b.is_right) AS only_challenger_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg(a.others_below) FILTER (a.label = 1) AS champion_auc,
    avg(b.others_below) FILTER (a.label = 1) AS challenger_auc,
    sqrt(var_samp(a.others_below - b.others_below) FILTER (a.label = 1) / sum(a.label)
        + var_samp(a.others_below - b.others_below) FILTER (a.label = 0) / sum(1 - a.label)) AS auc_gap_error
FROM champions JOIN newest USING (model_name)
JOIN placed a ON a.version_id = champions.version_id
JOIN placed b ON b.version_id = newest.version_id AND b.passenger_id = a.passenger_id
WHERE champions.version_id <> newest.version_id GROUP BY ALL"""

FOREST_SIZE_CURVE = f"""
WITH {MODEL_VIEWS},
running AS (
    SELECT version_id, label, tree_rank::INT AS tree_count, sum(vote) OVER so_far / tree_rank AS probability,
        sum(vote) OVER whole / count(*) OVER whole AS whole_probability
    FROM ({build_votes_query("test_by_version", "passenger_id, label")})
    WINDOW whole AS (PARTITION BY version_id, passenger_id),
        so_far AS (PARTITION BY version_id, passenger_id ORDER BY tree_rank)
    QUALIFY tree_rank % 10 = 0 OR tree_rank = count(*) OVER whole
),
staged AS MATERIALIZED (SELECT *, (probability > 0.5)::INT AS prediction FROM running),
changed AS (
    SELECT version_id, tree_count, count(*) FILTER (prediction <> (whole_probability > 0.5)::INT) AS changed_count
    FROM staged GROUP BY ALL
)
SELECT model_name, model_version, tree_count, accuracy, roc_auc, changed_count
FROM ({build_metrics_query("staged", "version_id, tree_count")})
JOIN changed USING (version_id, tree_count) JOIN versions USING (version_id)"""

IMPURITY_IMPORTANCE = f"""
WITH {REGISTRY_VIEWS},
masses AS (SELECT *, weight * 2 * class1_share * (1 - class1_share) AS mass FROM nodes),
splits AS (
    SELECT node.version_id, node.tree_id, node.feature AS input_name, greatest(node.mass - l.mass - r.mass, 0) AS gain
    FROM masses node
    JOIN masses l ON l.tree_id = node.tree_id AND l.position = node.left_pos
    JOIN masses r ON r.tree_id = node.tree_id AND r.position = node.right_pos
),
portions AS (
    SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY tree_id), 0)
        / count(DISTINCT if(gain > 0, tree_id, NULL)) OVER (PARTITION BY version_id) AS portion
    FROM splits
)
SELECT model_name, model_version, input_name, coalesce(sum(portion), 0) AS importance, count(gain) AS split_count
FROM (SELECT *, unnest({INPUT_NAME_LIST}) AS input_name FROM versions WHERE has_trees)
LEFT JOIN portions USING (version_id, input_name) GROUP BY ALL"""

PARTIAL_DEPENDENCE = f"""
WITH {MODEL_VIEWS},
cases AS (
    SELECT *, unnest(repeat(['pclass'], 3) || repeat(['age'], 9) || repeat(['fare'], 5)) AS input_name,
        unnest([1, 2, 3, 0, 10, 20, 30, 40, 50, 60, 70, 80, 5, 10, 20, 40, 80]) AS set_value
    FROM passengers SEMI JOIN complete USING (passenger_id)
),
altered AS (
    SELECT * REPLACE (
        if(input_name = 'pclass', set_value, pclass) AS pclass, if(input_name = 'age', set_value, age) AS age,
        if(input_name = 'fare', set_value, fare) AS fare
    )
    FROM cases
),
wanted AS (
    SELECT *, [{INPUTS}]::DOUBLE[] AS inputs, {PRODUCTION_VERSION}
    FROM ({features_of("altered", "input_name, set_value,")})
)
SELECT input_name, set_value, count(*) AS passenger_count, avg(probability) AS mean_probability,
    avg(prediction) AS positive_share
FROM ({build_scores_query("wanted", "passenger_id, input_name, set_value")}) GROUP BY ALL"""
