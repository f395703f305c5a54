"""DuckDB SQL versions of the train/test split queries."""

from coppice.plans.features_sql import (
    CORRECTED_FEATURE_VIEWS,
    FEATURE_VIEWS,
    INPUT_NAME_LIST,
    IS_COMPLETE,
)


def build_split_query(source: str, seed: int = 42) -> str:
    """Build a stratified split query adding `place` (rank in class) and `split_side` to eligible rows of `source`."""
    return f"""
    WITH usable AS (SELECT * FROM {source} WHERE {IS_COMPLETE} AND label IN (0, 1)),
    classes AS (SELECT label, count(*) AS c, sum(count(*)) OVER () AS n FROM usable GROUP BY label),
    shares AS (SELECT label, (n + 4) // 5 AS t, t * c // n AS floor_places, t * c % n AS remainder FROM classes),
    quotas AS (
        SELECT label, floor_places
            + if(row_number() OVER (ORDER BY remainder DESC, label) <= t - sum(floor_places) OVER (), 1, 0) AS places
        FROM shares
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('{seed}:' || passenger_id), passenger_id) AS place
        FROM usable
    )
    SELECT placed.*, if(place <= places, 'test', 'train') AS split_side FROM placed JOIN quotas USING (label)"""


SPLIT_VIEWS = f"""
{FEATURE_VIEWS},
split AS MATERIALIZED ({build_split_query("complete")}),
test AS (SELECT * FROM split WHERE split_side = 'test'),
train AS (SELECT * FROM split WHERE split_side = 'train')"""

HOLDOUT_SPLIT = f"WITH {SPLIT_VIEWS} SELECT passenger_id, label, split_side FROM split"

SPLIT_COUNTS = f"""
WITH {SPLIT_VIEWS},
members AS (
    SELECT split_side AS row_group, passenger_id, label FROM split
    UNION ALL SELECT 'all', passenger_id, label FROM features
    UNION ALL SELECT 'incomplete', passenger_id, label FROM features ANTI JOIN complete USING (passenger_id)
    UNION ALL SELECT 'unlabelled', passenger_id, label FROM complete ANTI JOIN split USING (passenger_id)
    UNION ALL SELECT unnest(['train', 'test', 'incomplete', 'unlabelled', 'all']), NULL, NULL
)
SELECT row_group, count(passenger_id) AS row_count, count(*) FILTER (label = 1) AS positive_count,
    count(*) FILTER (label = 0) AS negative_count, avg(label) FILTER (label IN (0, 1)) AS positive_share
FROM members GROUP BY ALL"""

SPLIT_FEATURE_BALANCE = f"""
WITH {SPLIT_VIEWS},
cells AS (
    SELECT split_side, unnest({INPUT_NAME_LIST}) AS input_name, unnest(inputs) AS value FROM split
    UNION ALL SELECT NULL, unnest({INPUT_NAME_LIST}), NULL
),
sides AS (
    SELECT input_name, value, if(split_side = 'train', value, NULL) AS a, if(split_side = 'test', value, NULL) AS b
    FROM cells
),
gaps AS (
    SELECT *, count(a) OVER so_far / nullif(count(a) OVER whole, 0)
        - count(b) OVER so_far / nullif(count(b) OVER whole, 0) AS gap
    FROM sides WINDOW whole AS (PARTITION BY input_name), so_far AS (PARTITION BY input_name ORDER BY value)
)
SELECT input_name, avg(a) AS train_mean, avg(b) AS test_mean,
    CASE WHEN min(a) < max(a) OR min(b) < max(b)
        THEN (avg(b) - avg(a)) / sqrt((var_samp(a) + var_samp(b)) / 2) END AS standardized_gap,
    max(abs(gap)) AS ks_distance
FROM gaps GROUP BY ALL"""

SPLIT_SHARED_TICKETS = f"""
WITH {SPLIT_VIEWS},
ticketed AS (SELECT split.*, nullif(ticket, '') AS ticket FROM split JOIN passengers USING (passenger_id))
SELECT me.passenger_id, me.label, count(other.label) AS train_companions, avg(other.label) AS companion_survival_rate,
    count(*) FILTER (other.inputs = me.inputs) AS identical_companions
FROM ticketed me LEFT JOIN (FROM ticketed WHERE split_side = 'train') other ON other.ticket = me.ticket
WHERE me.split_side = 'test' GROUP BY ALL"""

SPLIT_MOVES_AFTER_CHANGES = f"""
WITH {SPLIT_VIEWS}, {CORRECTED_FEATURE_VIEWS},
new_split AS ({build_split_query("corrected")}),
before AS (
    SELECT passenger_id, coalesce(split_side, 'unusable') AS side FROM features LEFT JOIN split USING (passenger_id)
),
after AS (
    SELECT passenger_id, coalesce(split_side, 'unusable') AS side
    FROM corrected LEFT JOIN new_split USING (passenger_id)
)
SELECT passenger_id, coalesce(before.side, 'absent') AS side_before, coalesce(after.side, 'absent') AS side_after,
    passenger_id IN (SELECT passenger_id FROM deciding) AS has_change
FROM before FULL JOIN after USING (passenger_id) WHERE before.side IS DISTINCT FROM after.side"""
