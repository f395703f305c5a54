"""CSV manifest ingestion: read files as numbered lines, then parse them into typed records and rejected lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coppice.functions import csv_fields
from coppice.functions.sql_text import literal, aliased_exprs, quoted
from coppice.operators.reshape import with_pushdown_barrier, value_at
from coppice.runtime import broadcast_if_small, materialize
from coppice.sources.folders import Folder
from coppice.sources.tables import PASSENGER_TYPES

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
LINE_LINEAGE_COLUMNS = LINE_COLUMNS[:2]
# Manifest header names for the columns of `PASSENGER_TYPES`.
HEADER = tuple(
    "PassengerId Survived Pclass Name Sex Age SibSp Parch Ticket Fare Cabin Embarked".split()
)
_MAX_BROADCAST_BLOCKS = 100_000


def read_manifest_files(
    spark: SparkSession, path: str, header: Sequence[str] = HEADER
) -> DataFrame:
    """Read the CSV files under `path` as numbered lines, with the `manifest_lines` schema plus each file's layout.

    `field_count` is the number of fields in the file's first line. `positions` holds the 1-based position of each
    `header` name in that line, and is null unless every name appears exactly once. `file_name` is relative to `path`.

    Large files are read in parallel blocks. Each line number is the line's position in its block plus the line count
    of all preceding blocks, so no file has to go through a single task. The lines are materialized first because
    block size depends on the number of executors at read time.
    """
    base_uri = f"{Folder(spark, path).uri()}/"
    full_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    relative_path = f"substring({full_path}, {len(base_uri) + 1})"
    base_name = f"substring_index({full_path}, '/', -1)"
    lines_df = materialize(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path",
            f"if(startswith({full_path}, {literal(base_uri)}), {relative_path}, {base_name}) AS file_name",
            "_metadata.file_block_start AS block",
            "if(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line_text",
            "_metadata.file_modification_time AS delivered_at",
        )
    )
    blocks_df = lines_df.groupBy("file_path", "block").agg(
        *aliased_exprs(
            lines="count(*)",
            last_id="max(line_id)",
            first_line="min_by(line_text, line_id)",
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("block")
    layouts_df = blocks_df.select(
        "file_path",
        "block",
        (F.sum("lines").over(file_window) - F.col("last_id")).alias("shift"),
        F.first("first_line").over(file_window).alias("names"),
    ).withColumn("names", csv_fields.parse_fields(F.col("names")))
    expected_names = f"array({', '.join(map(literal, header))})"
    is_valid_header = f"forall({expected_names}, name -> size(filter(names, given -> given = name)) = 1)"
    layouts_df = layouts_df.selectExpr(
        "* EXCEPT (names)",
        "size(names) AS field_count",
        f"if({is_valid_header}, transform({expected_names}, name -> int(array_position(names, name))), NULL) AS positions",
    )
    return (
        lines_df.join(
            broadcast_if_small(layouts_df, _MAX_BROADCAST_BLOCKS),
            ["file_path", "block"],
        )
        .withColumn("line_no", (F.col("line_id") + F.col("shift")).cast("int"))
        .select(*LINE_COLUMNS, "delivered_at", "field_count", "positions")
    )


def parse_lines(
    lines_df: DataFrame, schema: Mapping[str, str] = PASSENGER_TYPES
) -> DataFrame:
    """Parse data lines into typed columns, with a rejection `reason` for each invalid line.

    `schema` maps columns to 'bigint', 'double' or 'string'; the first column is the record ID. Fields are matched by
    header for lines from `read_manifest_files`, and by schema order otherwise. Headers and empty lines are skipped.
    `reason` is the first failed check: 'bad_header' (the file has no valid header), 'bad_shape' (wrong field count or
    an unclosed quote), 'bad_number' or 'missing_id'.
    """
    field_exprs = {name: f"texts[{position}]" for position, name in enumerate(schema)}
    numeric_cols = {
        name: csv_fields.as_number(name, dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }
    records_df = with_pushdown_barrier(
        _split_fields(lines_df, len(schema)).select("*", *aliased_exprs(**field_exprs)),
        numeric_cols,
    )
    bad_number_conditions = (
        f"{field_exprs[name]} IS NOT NULL AND {quoted(name)} IS NULL"
        for name in numeric_cols
    )
    reason_expr = f"""
        CASE WHEN positions IS NULL THEN 'bad_header'
            WHEN texts IS NULL THEN 'bad_shape'
            WHEN {" OR ".join(["false", *bad_number_conditions])} THEN 'bad_number'
            WHEN texts[0] IS NULL THEN 'missing_id'
        END"""
    return records_df.selectExpr(
        *LINE_COLUMNS, f"{reason_expr} AS reason", *map(quoted, schema)
    )


def select_valid_records(parsed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid records, with the line columns listed in `keep` first. Lines and IDs are not deduplicated."""
    return parsed_df.filter("reason IS NULL").drop(
        "reason", *(column for column in LINE_COLUMNS if column not in keep)
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid lines with their source location and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "line_no", "reason", "line_text"
    )


def refused_files(rejected_df: DataFrame) -> DataFrame:
    """Return the name and `first_line` of each file whose lines were rejected for an invalid header."""
    return rejected_df.filter("reason = 'bad_header' AND line_no = 1").selectExpr(
        "file_name", "line_text AS first_line"
    )


def ingest_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read valid records from the CSV files under `path` (manifests by default). Columns may appear in any order.

    Pass `header` if the column names in the files differ from those in `schema`.
    """
    lines_df = read_manifest_files(spark, path, header or list(schema or HEADER))
    return select_valid_records(parse_lines(lines_df, schema or PASSENGER_TYPES))


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each column in each file, as a loader would without an explicit schema.

    An integer column is inferred as 'bigint' only if it has no nulls, matching loaders with non-nullable integers.
    """
    text_col = F.col("text")
    records_df = _split_fields(lines_df, len(PASSENGER_TYPES))
    fields_df = records_df.select(
        "file_name", F.posexplode("texts").alias("position", "text")
    )
    column_stats_df = fields_df.groupBy("file_name", "position").agg(
        F.count("*").alias("record_count"),
        F.count_if(text_col.isNull()).alias("null_count"),
        F.bool_and(csv_fields.as_number("text", "bigint").isNotNull()).alias(
            "all_whole"
        ),
        F.bool_and(text_col.isNull() | csv_fields.is_decimal("text")).alias(
            "all_decimal"
        ),
    )
    inferred_type = (
        F.when(F.col("all_whole"), "bigint")
        .when(F.col("all_decimal"), "double")
        .otherwise("string")
    )
    return column_stats_df.select(
        "file_name",
        value_at(list(PASSENGER_TYPES)).alias("column_name"),
        inferred_type.alias("inferred_type"),
        "record_count",
        "null_count",
    )


def _split_fields(lines_df: DataFrame, num_columns: int) -> DataFrame:
    """Split each data line into a `texts` array of unquoted fields. The array is null for malformed lines."""
    ordered_fields = ", ".join(
        f"try_element_at(texts, positions[{index}])" for index in range(num_columns)
    )
    fields_expr = f"if(size(texts) = field_count AND positions IS NOT NULL, array({ordered_fields}), NULL)"
    if "positions" not in lines_df.columns:
        lines_df = lines_df.selectExpr("*", f"sequence(1, {num_columns}) AS positions")
        fields_expr = f"if(size(texts) = {num_columns}, texts, NULL)"
    records_df = lines_df.filter("if(line_no = 1, positions IS NULL, line_text != '')")
    split_df = with_pushdown_barrier(
        records_df, {"texts": csv_fields.parse_fields(F.col("line_text"))}
    )
    return split_df.withColumn("texts", F.expr(fields_expr))
