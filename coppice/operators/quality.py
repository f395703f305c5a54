"""Data quality checks for raw passenger values that feature engineering would impute, misinterpret or ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import DEFAULT_TITLE, PORTS, title

# Per-column predicates matching raw values that the feature rules do not expect.
_UNEXPECTED_PREDICATES = {
    "survived": "survived NOT IN (0, 1)",
    "pclass": "pclass NOT IN (1, 2, 3)",
    "full_name": f"title = '{DEFAULT_TITLE}'",
    "sex": "sex NOT IN ('male', 'female')",
    "age": "age < 0 OR age = double('Infinity')",
    "sibsp": "sibsp < 0",
    "parch": "parch < 0",
    "ticket": "false",
    "fare": "fare < 0 OR fare = double('Infinity')",
    "cabin": "false",
    "embarked": f"embarked NOT IN {PORTS}",
}
_TITLE_PATTERN = r", ([A-Za-z]++)\."


def build_quality_report(raw: DataFrame) -> DataFrame:
    """Count missing, blank and otherwise unexpected values for every column in one pass."""
    dtypes = dict(raw.dtypes)

    def build_counts_sql(name: str) -> str:
        is_missing = (
            f"isnull(nanvl({name}, NULL))"
            if dtypes[name] == "double"
            else f"isnull({name})"
        )
        is_blank = f"trim({name}) = ''" if dtypes[name] == "string" else "false"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({is_missing}) AS missing_count,
            count_if({is_blank}) AS blank_count,
            count_if(NOT ({is_missing} OR {is_blank}) AND ({_UNEXPECTED_PREDICATES[name]})) AS unexpected_count
        )"""

    counts = raw.withColumn("title", title()).agg(
        *aliased_exprs(
            findings=f"array({', '.join(map(build_counts_sql, _UNEXPECTED_PREDICATES))})"
        )
    )
    return counts.select(F.inline("findings"))


def compute_title_coverage(raw: DataFrame) -> DataFrame:
    """Compute passenger counts and survival rates by the title parsed after the surname and the rule-assigned title."""
    parsed_title = F.coalesce(
        F.nullif(F.regexp_extract("full_name", _TITLE_PATTERN, 1), F.lit("")),
        F.lit("(none)"),
    )
    outcome = F.when(F.col("survived").isin(0, 1), F.col("survived"))
    return raw.groupBy(
        parsed_title.alias("written_title"), title().alias("assigned_title")
    ).agg(
        F.count("*").alias("passenger_count"),
        F.count(outcome).alias("labelled_count"),
        F.avg(outcome).alias("survival_rate"),
    )
