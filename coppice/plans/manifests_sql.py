"""DuckDB SQL versions of the manifest queries."""

from coppice.plans.features_sql import features_of

_QUOTED = '"(?:[^"]|"")*"'
_FIELD = f'(?:{_QUOTED})?(?:[^",][^,]*)?'

RECORD_VIEWS = rf"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD},){{11}}{_FIELD}')
        THEN regexp_extract_all(line_text || ',', '({_FIELD}),', 1) END AS fields
    FROM manifest_lines WHERE line_no <> 1 AND line_text <> ''
),
unquoted AS (
    SELECT *, list_transform(fields, lambda field: if(
        starts_with(field, '"'),
        replace(regexp_extract(field, '^{_QUOTED}')[2:-2], '""', '"') || regexp_replace(field, '^{_QUOTED}', ''),
        field
    )) AS words
    FROM split_lines
),
texts AS MATERIALIZED (
    SELECT *, list_transform(words, lambda word: if(word IN ('', 'NA', 'N/A', 'NaN', 'NULL'), NULL, word)) AS f
    FROM unquoted
),
judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN f IS NULL THEN 'bad_shape'
        WHEN len(list_filter(
            [f[1], f[2], f[3], f[7], f[8]] || [regexp_replace(n, '\.[0-9]+$', '') FOR n IN [f[6], f[10]]],
            lambda n: n IS NOT NULL AND NOT (regexp_full_match(n, '-?[0-9]+') AND try_cast(n AS BIGINT) IS NOT NULL)
        )) > 0 THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'missing_id' END AS reason
    FROM texts
),
records AS (
    SELECT line_id, file_name, f[1]::BIGINT AS passenger_id, f[2]::BIGINT AS survived, f[3]::BIGINT AS pclass,
        f[4] AS full_name, f[5] AS sex, f[6]::DOUBLE AS age, f[7]::BIGINT AS sibsp, f[8]::BIGINT AS parch,
        f[9] AS ticket, f[10]::DOUBLE AS fare, f[11] AS cabin, f[12] AS embarked
    FROM judged WHERE reason IS NULL
)"""

INGEST_MANIFESTS = (
    f"WITH {RECORD_VIEWS} SELECT * EXCLUDE (line_id, file_name) FROM records"
)

MANIFEST_REJECTS = f"""
WITH {RECORD_VIEWS} SELECT line_id, file_name, line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"""

MANIFEST_INFERRED_TYPES = rf"""
WITH {RECORD_VIEWS},
cells AS (
    SELECT file_name, unnest(f) AS text, unnest([
        'passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age', 'sibsp', 'parch', 'ticket', 'fare', 'cabin',
        'embarked'
    ]) AS column_name
    FROM texts WHERE f IS NOT NULL
)
SELECT file_name, column_name,
    CASE WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?[0-9]+')) = count(*) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) = count(text) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) AS record_count, count(*) - count(text) AS null_count
FROM cells GROUP BY file_name, column_name"""

FEATURE_JOB = f"WITH {RECORD_VIEWS} {features_of('records')}"
