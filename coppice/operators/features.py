"""From raw passenger records to the feature table, and from there to model inputs. Nothing here shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coppice.errors import SignatureMismatchError
from coppice.functions import encoding
from coppice.functions.sql_text import literal, quoted
from coppice.operators.reshape import to_double_array

# The model's inputs, in signature order.
INPUT_NAMES = (
    "pclass",
    "sex_male",
    "age",
    "is_child",
    "is_teen",
    "is_senior",
    "sibsp",
    "parch",
    "family_size",
    "is_alone",
    "fare",
    "fare_log",
    "embarked_c",
    "embarked_q",
    "embarked_s",
    "has_cabin",
    "title_mr",
    "title_mrs",
    "title_miss",
    "title_master",
)
# In the feature table the label comes first and the id stands before the four title flags.
FEATURE_COLUMNS = ("label", *INPUT_NAMES[:-4], "passenger_id", *INPUT_NAMES[-4:])
# Rows that a stream appended or a correction replaced also say which line or change they came from.
LINEAGE_COLUMNS = ("line_id", "file_name", "change_id")
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

# The fixed rules of the feature table: fills for missing values, age bands, ports, and titles in order of precedence.
DEFAULT_FILL_VALUES = {"age": 28.0, "fare": 14.45}
AGE_BANDS = {"is_child": (None, 12), "is_teen": (12, 18), "is_senior": (60, None)}
PORTS = ("C", "Q", "S")
TITLES = {"Mr.": "Mr", "Mrs.": "Mrs", "Miss.": "Miss", "Master.": "Master"}
DEFAULT_TITLE = "Other"


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Give columns another type. A value that does not fit becomes null."""
    return df.withColumns(
        {
            name: F.expr(f"try_cast({quoted(name)} AS {kind})")
            for name, kind in types.items()
        }
    )


def impute(df: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in each named column with its fill."""
    return df.withColumns(
        {name: encoding.fill_missing(name, fill) for name, fill in fills.items()}
    )


def title() -> Column:
    """The title that `full_name` is taken to carry."""
    return encoding.first_match("full_name", TITLES, DEFAULT_TITLE)


def build_features(
    raw: DataFrame,
    fills: Mapping[str, float | None] = DEFAULT_FILL_VALUES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 22 numeric feature columns for every raw record, after the columns named in `keep`.

    The age bands look at the age before filling, so a passenger of unknown age is in none of them.
    """
    relatives = ["sibsp", "parch"]
    typed = cast_columns(raw, dict.fromkeys(["survived", "pclass", *relatives], "int"))
    encoded = typed.withColumn("title", title()).withColumns(
        {
            "label": F.col("survived"),
            "sex_male": encoding.binary_encode("sex", "male"),
            **encoding.range_flags("age", AGE_BANDS),
            "family_size": encoding.group_size(relatives),
            "is_alone": encoding.zero_sum_flag(relatives),
            "fare_log": encoding.log_feature("fare", fills["fare"]),
            **encoding.one_hot("embarked", PORTS),
            "has_cabin": encoding.presence_flag("cabin"),
            **encoding.one_hot("title", TITLES.values()),
        }
    )
    return impute(encoded, fills).selectExpr(*map(quoted, keep), *FEATURE_COLUMNS)


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Those of the `ORIGIN_COLUMNS` that a table has."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


def check_signature(
    df: DataFrame, input_names: Sequence[str], input_types: Sequence[str] = ()
) -> None:
    """Fail unless `df` has every input, with its type or a narrower one. Without types, any number will do."""
    given, faults = dict(df.dtypes), []
    for name, kind in zip(
        input_names, input_types or ["double"] * len(input_names), strict=True
    ):
        if given.get(name) not in _NUMERIC_TYPES[: _NUMERIC_TYPES.index(kind) + 1]:
            faults.append(
                f"{name} is {given[name]} instead of {kind}"
                if name in given
                else f"{name} is absent"
            )
    if faults:
        raise SignatureMismatchError(
            f"The table does not fit the model's signature: {'; '.join(faults)}."
        )


def input_array(input_names: Sequence[str] = INPUT_NAMES) -> Column:
    """The inputs as one array of doubles."""
    return to_double_array(input_names)


def is_complete(df: DataFrame, input_names: Sequence[str] = INPUT_NAMES) -> Column:
    """Whether a row can be scored: every input is present and finite."""
    return F.expr(" AND ".join(_not_missing_predicates(df, input_names).values()))


def is_usable(features: DataFrame) -> Column:
    """Whether a model can learn from a row or be judged on it: it is complete, and its label is 0 or 1."""
    return is_complete(features) & F.expr("label IS NOT NULL AND label IN (0, 1)")


def assemble_inputs(
    features: DataFrame, input_names: Sequence[str] = INPUT_NAMES
) -> DataFrame:
    """The complete rows, with their inputs gathered in the array `inputs`. Nothing is filled in for the others."""
    return features.filter(is_complete(features, input_names)).withColumn(
        "inputs", input_array(input_names)
    )


def filter_usable_rows(features: DataFrame) -> DataFrame:
    return features.filter(is_usable(features))


def find_incomplete_rows(
    features: DataFrame, input_names: Sequence[str] = INPUT_NAMES
) -> DataFrame:
    """The passengers that `assemble` leaves out, with the inputs they lack joined by commas."""
    tests = _not_missing_predicates(features, input_names)
    lacking = ", ".join(
        f"if({test}, NULL, {literal(name)})" for name, test in tests.items()
    )
    return features.filter(~is_complete(features, input_names)).select(
        "passenger_id", F.expr(f"concat_ws(',', {lacking})").alias("missing_inputs")
    )


def _not_missing_predicates(
    df: DataFrame, input_names: Sequence[str]
) -> dict[str, str]:
    """SQL per input. Whole numbers get a bare null test, which folds away for flags, so their source is not read."""
    check_signature(df, input_names)
    fractional = {name for name, kind in df.dtypes if kind in ("float", "double")}
    finite = "(abs({}) < double('Infinity')) IS TRUE"
    present = "{} IS NOT NULL"
    return {
        name: (finite if name in fractional else present).format(quoted(name))
        for name in input_names
    }
