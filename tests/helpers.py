"""Result comparison helpers and reference implementations of the computations under test."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.forest import Forest
from coppice.operators.features import INPUT_NAMES
from coppice.runtime import create_local_df
from coppice.sources.tables import NODE_COLUMNS, SCHEMAS


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same rows in any order, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        table if hasattr(table, "to_pylist") else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert _close(list(got.values()), list(wanted.values())), f"\n{got}\n{wanted}"


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def predict_tree(nodes, inputs, position=0):
    """Predict from a dict of inputs. A split on a missing feature takes the weighted average of both children."""
    node = nodes[position]
    if node.get("feature") is None:
        return node["class1_share"]
    left, right = node["left_pos"], node["right_pos"]
    if node["feature"] in inputs:
        return predict_tree(
            nodes,
            inputs,
            left if inputs[node["feature"]] <= node["threshold"] else right,
        )
    return (
        sum(
            nodes[child]["weight"] * predict_tree(nodes, inputs, child)
            for child in (left, right)
        )
        / node["weight"]
    )


def predict_forest(trees, inputs):
    return sum(predict_tree(nodes, inputs) for nodes in trees) / len(trees)


def make_forest(trees, input_names=INPUT_NAMES):
    """Build a `Forest` from lists of node dicts."""
    nodes = [
        node | {"position": position}
        for tree in trees
        for position, node in enumerate(tree)
    ]
    schema = to_arrow_schema(StructType.fromDDL(f"position int, {NODE_COLUMNS}"))
    return Forest.from_nodes(pa.Table.from_pylist(nodes, schema), input_names)


def make_table_df(spark, table, rows):
    """Create a DataFrame from dicts using an input table's schema. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return create_local_df(
        spark, [[*map(row.get, columns)] for row in rows], SCHEMAS[table]
    )


def collect_column(df, name):
    return [row[0] for row in df.select(name).collect()]


def measure_shuffle_write(df):
    """Execute a DataFrame and return the total records and bytes written by its shuffles."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            for name in ("shuffleRecordsWritten", "shuffleBytesWritten", "dataSize"):
                totals[name] += node.metrics().apply(name).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return totals


def stop(*_):
    """Simulate a job interruption when patched in for one of its steps."""
    raise InterruptedError


def drop_catalog_entries(warehouse):
    """Drop catalog entries but keep the data files, simulating the loss of the session catalog on restart."""
    for table in warehouse.spark.catalog.listTables(warehouse.schema_name):
        warehouse.spark.sql(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {warehouse.name(table.name)}"
        )


def _to_sorted_rows(table):
    def sort_key(row):
        exact_values = [
            repr(value)
            for value in row.values()
            if isinstance(value, int | str) or value is None
        ]
        timestamps = [
            value.isoformat() for value in row.values() if hasattr(value, "isoformat")
        ]
        return (
            exact_values,
            timestamps,
            [
                f"{value + 0.0:.6e}"
                for value in row.values()
                if isinstance(value, float)
            ],
        )

    def strip_timezone(field):
        return (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )

    return sorted(
        table.cast(pa.schema(map(strip_timezone, table.schema))).to_pylist(),
        key=sort_key,
    )


def _close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
