"""DuckDB reference SQL for the feature queries. Constants ending in `_VIEWS` are CTEs that other queries reuse."""

INPUTS = """
    pclass, sex_male, age, is_child, is_teen, is_senior, sibsp, parch, family_size, is_alone, fare, fare_log,
    embarked_c, embarked_q, embarked_s, has_cabin, title_mr, title_mrs, title_miss, title_master
"""
INPUT_NAME_LIST = str([name.strip() for name in INPUTS.split(",")])


def features_of(source: str, passthrough_cols: str = "") -> str:
    """Build a query that selects `passthrough_cols`, then the features derived from the raw records in `source`."""
    return f"""
    SELECT {passthrough_cols} try_cast(survived AS INT) AS label, try_cast(pclass AS INT) AS pclass,
        if(sex = 'male', 1, 0) AS sex_male, coalesce(years, 28.0) AS age,
        if(years < 12, 1, 0) AS is_child, if(years >= 12 AND years < 18, 1, 0) AS is_teen,
        if(years >= 60, 1, 0) AS is_senior,
        siblings AS sibsp, parents AS parch, siblings::BIGINT + parents + 1 AS family_size,
        if(siblings::BIGINT + parents = 0, 1, 0) AS is_alone,
        paid AS fare, CASE WHEN paid > -1 THEN ln(1 + paid) END AS fare_log,
        if(embarked = 'C', 1, 0) AS embarked_c, if(embarked = 'Q', 1, 0) AS embarked_q,
        if(embarked = 'S', 1, 0) AS embarked_s, if(cabin IS NULL, 0, 1) AS has_cabin, passenger_id,
        if(title = 'Mr', 1, 0) AS title_mr, if(title = 'Mrs', 1, 0) AS title_mrs,
        if(title = 'Miss', 1, 0) AS title_miss, if(title = 'Master', 1, 0) AS title_master
    FROM (
        SELECT *, if(isnan(age), NULL, age) AS years, coalesce(if(isnan(fare), NULL, fare), 14.45) AS paid,
            try_cast(sibsp AS INT) AS siblings, try_cast(parch AS INT) AS parents, {TITLE} AS title
        FROM {source}
    )"""


TITLE = """
    CASE WHEN contains(full_name, 'Mr.') THEN 'Mr' WHEN contains(full_name, 'Mrs.') THEN 'Mrs'
        WHEN contains(full_name, 'Miss.') THEN 'Miss' WHEN contains(full_name, 'Master.') THEN 'Master'
        ELSE 'Other' END"""

IS_COMPLETE = (
    f"len(list_filter([{INPUTS}]::DOUBLE[], lambda input: isfinite(input))) = 20"
)

FEATURE_VIEWS = f"""
features AS MATERIALIZED ({features_of("passengers")}),
complete AS MATERIALIZED (SELECT *, [{INPUTS}]::DOUBLE[] AS inputs FROM features WHERE {IS_COMPLETE})"""

CORRECTED_FEATURE_VIEWS = f"""
deciding AS (
    SELECT * FROM passenger_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, change_id DESC) = 1
),
corrected_records AS (
    SELECT * FROM passengers WHERE passenger_id NOT IN (SELECT passenger_id FROM deciding)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE change_kind = 'upsert'
),
corrected AS MATERIALIZED ({features_of("corrected_records", "change_id AS last_change_id,")})"""

CELL_VIEWS = f"""
{FEATURE_VIEWS},
cells AS MATERIALIZED (
    SELECT id, column_name, if(isfinite(value), value, NULL) AS value
    FROM (SELECT passenger_id AS id, COLUMNS(*)::DOUBLE FROM (FROM features UNION ALL BY NAME SELECT NULL AS label))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (label, passenger_id, {INPUTS}))
),
correlations AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value) END AS correlation,
        count(a.value + b.value) AS pair_count
    FROM cells a JOIN cells b ON a.id IS NOT DISTINCT FROM b.id
    WHERE 'passenger_id' NOT IN (a.column_name, b.column_name)
    GROUP BY ALL
)"""

PASSENGER_FEATURES = features_of("passengers")

MODEL_INPUTS = f"WITH {FEATURE_VIEWS} SELECT passenger_id, label, inputs FROM complete"

INCOMPLETE_PASSENGERS = f"""
WITH {FEATURE_VIEWS},
lacking AS (
    SELECT passenger_id, list_transform([{INPUTS}]::DOUBLE[], lambda input: isfinite(input) IS NOT TRUE) AS lacks
    FROM features ANTI JOIN complete USING (passenger_id)
)
SELECT passenger_id, array_to_string(list_where({INPUT_NAME_LIST}, lacks), ',') AS missing_inputs FROM lacking"""

MEDIAN_IMPUTATION = """
WITH marked AS (
    SELECT *, age IS NULL OR isnan(age) AS age_was_missing, fare IS NULL OR isnan(fare) AS fare_was_missing
    FROM passengers
),
filled AS (
    SELECT * REPLACE (
        if(age_was_missing, (SELECT median(age) FROM passengers WHERE isfinite(age)), age) AS age,
        if(fare_was_missing, (SELECT median(fare) FROM passengers WHERE isfinite(fare)), fare) AS fare
    )
    FROM marked
)
SELECT passenger_id, age, fare, CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare_log, age_was_missing, fare_was_missing
FROM filled"""

RAW_QUALITY_REPORT = f"""
WITH verdicts AS (
    SELECT
        CASE WHEN survived IS NULL THEN 'missing' WHEN survived NOT IN (0, 1) THEN 'odd' ELSE 'fine' END AS survived,
        CASE WHEN pclass IS NULL THEN 'missing' WHEN pclass NOT IN (1, 2, 3) THEN 'odd' ELSE 'fine' END AS pclass,
        CASE WHEN full_name IS NULL THEN 'missing' WHEN trim(full_name, ' ') = '' THEN 'blank'
            WHEN {TITLE} = 'Other' THEN 'odd' ELSE 'fine' END AS full_name,
        CASE WHEN sex IS NULL THEN 'missing' WHEN trim(sex, ' ') = '' THEN 'blank'
            WHEN sex NOT IN ('male', 'female') THEN 'odd' ELSE 'fine' END AS sex,
        CASE WHEN embarked IS NULL THEN 'missing' WHEN trim(embarked, ' ') = '' THEN 'blank'
            WHEN embarked NOT IN ('C', 'Q', 'S') THEN 'odd' ELSE 'fine' END AS embarked,
        CASE WHEN ticket IS NULL THEN 'missing' WHEN trim(ticket, ' ') = '' THEN 'blank' ELSE 'fine' END AS ticket,
        CASE WHEN cabin IS NULL THEN 'missing' WHEN trim(cabin, ' ') = '' THEN 'blank' ELSE 'fine' END AS cabin,
        CASE WHEN age IS NULL OR isnan(age) THEN 'missing' WHEN age < 0 OR isinf(age) THEN 'odd' ELSE 'fine' END AS age,
        CASE WHEN fare IS NULL OR isnan(fare) THEN 'missing' WHEN fare < 0 OR isinf(fare) THEN 'odd'
            ELSE 'fine' END AS fare,
        CASE WHEN sibsp IS NULL THEN 'missing' WHEN sibsp < 0 THEN 'odd' ELSE 'fine' END AS sibsp,
        CASE WHEN parch IS NULL THEN 'missing' WHEN parch < 0 THEN 'odd' ELSE 'fine' END AS parch
    FROM passengers
    UNION ALL BY NAME SELECT NULL AS sex
)
SELECT column_name, count(verdict) AS row_count, count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'blank') AS blank_count, count(*) FILTER (verdict = 'odd') AS unexpected_count
FROM verdicts UNPIVOT INCLUDE NULLS (verdict FOR column_name IN (COLUMNS(*)))
GROUP BY ALL"""

TITLE_COVERAGE = rf"""
SELECT coalesce(nullif(regexp_extract(full_name, ', ([A-Za-z]+)\.', 1), ''), '(none)') AS written_title,
    {TITLE} AS assigned_title, count(*) AS passenger_count, count(*) FILTER (survived IN (0, 1)) AS labelled_count,
    avg(survived) FILTER (survived IN (0, 1)) AS survival_rate
FROM passengers GROUP BY ALL"""

FEATURE_PROFILE = f"""
WITH {CELL_VIEWS}
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
    min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL"""

FEATURE_CORRELATION_MATRIX = f"WITH {CELL_VIEWS} SELECT * FROM correlations"

LABEL_CORRELATION = f"""
WITH {CELL_VIEWS}
SELECT column_a AS column_name, correlation, pair_count,
    row_number() OVER (ORDER BY round(correlation, 9) DESC NULLS LAST, column_a)::INT AS sort_position
FROM correlations WHERE column_b = 'label'"""

SURVIVAL_BY_SEGMENT = f"""
WITH labelled AS (
    SELECT label, fare, if(pclass IN (1, 2, 3), pclass::TEXT, 'other') AS class,
        if(sex_male = 1, 'male', 'not_male') AS sex,
        CASE WHEN is_child THEN 'child' WHEN is_teen THEN 'teen' WHEN is_senior THEN 'senior'
            WHEN years IS NULL THEN 'unknown' ELSE 'adult' END AS band,
        CASE WHEN embarked_c THEN 'C' WHEN embarked_q THEN 'Q' WHEN embarked_s THEN 'S' ELSE 'other' END AS harbour
    FROM ({features_of("passengers", "years,")}) WHERE label IN (0, 1)
)
SELECT coalesce(class, 'all') AS travel_class, coalesce(sex, 'all') AS sex_group, coalesce(band, 'all') AS age_band,
    coalesce(harbour, 'all') AS port, count(*) AS passenger_count, sum(label)::BIGINT AS survivor_count,
    avg(label) AS survival_rate, avg(fare) FILTER (isfinite(fare)) AS mean_fare
FROM labelled GROUP BY CUBE (class, sex, band, harbour) HAVING count(*) > 0"""

FEATURE_TABLE_UPSERT = (
    f"WITH {CORRECTED_FEATURE_VIEWS} SELECT * EXCLUDE (last_change_id) FROM corrected"
)
