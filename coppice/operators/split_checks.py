"""Validate a train/test split: row count reconciliation, distribution balance, and data leakage."""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coppice.config import TEST_SIZE
from coppice.functions.sql_text import aliased_exprs
from coppice.operators.features import INPUT_NAMES, is_complete, is_usable
from coppice.operators.ordered import add_running_totals
from coppice.operators.profiling import count_rows
from coppice.operators.reshape import stack_values, value_at, append_null_row
from coppice.operators.salting import (
    find_skewed_keys,
    aggregate_salted_groups,
    with_salt,
)
from coppice.operators.split import Split, split_holdout, allocate_class_quotas
from coppice.runtime import (
    collect_small,
    run_concurrently,
    create_local_df,
    get_shuffle_partitions,
)


def summarize_split_counts(features: DataFrame) -> DataFrame:
    """Return row counts and class proportions for 'train', 'test', 'incomplete', 'unlabelled' and 'all'.

    The train and test sizes depend only on the class counts, so a single aggregation is enough.
    """
    status_df = features.select(
        is_complete(features).alias("complete"),
        *aliased_exprs(label="if(label IN (0, 1), label, NULL)"),
    )
    group_counts = {
        name: Counter() for name in ("train", "test", "incomplete", "unlabelled", "all")
    }
    for complete, label, count in collect_small(
        count_rows(status_df, status_df.columns)
    ):
        group_counts[
            "incomplete" if not complete else "unlabelled" if label is None else "train"
        ][label] = count
        group_counts["all"][label] += count
    group_counts["test"].update(allocate_class_quotas(group_counts["train"], TEST_SIZE))
    group_counts["train"].subtract(group_counts["test"])

    report_df = create_local_df(
        features.sparkSession,
        [
            (name, counts.total(), counts[1], counts[0])
            for name, counts in group_counts.items()
        ],
        "row_group string, row_count bigint, positive_count bigint, negative_count bigint",
    )
    return report_df.selectExpr(
        "*",
        "try_divide(positive_count, positive_count + negative_count) AS positive_share",
    )


def compute_split_balance(split: Split) -> DataFrame:
    """Return each input's train and test means, standardised mean difference, and exact Kolmogorov-Smirnov distance."""
    df = append_null_row(
        split.rows.withColumn("in_test", F.expr("split_side = 'test'"))
    )
    value_counts_df = (
        stack_values(df, INPUT_NAMES, keep=["in_test"])
        .groupBy("position", "value")
        .agg(*aliased_exprs(train="count_if(NOT in_test)", test="count_if(in_test)"))
        .selectExpr("*", "value * train AS train_sum", "value * test AS test_sum")
    )
    totals_df = add_running_totals(
        value_counts_df,
        ["position"],
        "value",
        ["train", "test", "train_sum", "test_sum"],
    )

    def mean_sql(side: str) -> str:
        return f"try_divide({side}_sum_total, {side}_total)"

    def variance_sql(side: str) -> str:
        sum_of_squares = f"if(count_if({side} > 0) > 1, sum({side} * pow(value - {mean_sql(side)}, 2)), 0)"
        return f"if(sum({side}) > 1, {sum_of_squares} / (sum({side}) - 1), NULL)"

    stats_df = totals_df.groupBy("position").agg(
        *aliased_exprs(
            train_mean=f"max({mean_sql('train')})",
            test_mean=f"max({mean_sql('test')})",
            spread=f"sqrt(({variance_sql('train')} + {variance_sql('test')}) / 2)",
            ks_distance="max(abs(try_divide(train_through, train_total) - try_divide(test_through, test_total)))",
        )
    )
    standardized_gap = F.expr(
        "try_divide(test_mean - train_mean, spread) AS standardized_gap"
    )
    return stats_df.select(
        value_at(INPUT_NAMES).alias("input_name"),
        "train_mean",
        "test_mean",
        standardized_gap,
        "ks_distance",
    )


def compute_ticket_leakage(split: Split) -> DataFrame:
    """For each test passenger, count the training passengers with the same `ticket`, and those with identical inputs too.

    Uses aggregation to avoid a pairwise self-join. Non-skewed tickets need a single shuffle, while skewed tickets are
    salted across all tasks. Skewed keys are detected on the test set, which is a random sample of the table. Both
    paths produce the same counts.
    """
    df = split.rows.fillna("", ["ticket"])
    companion_flag = F.expr("int(split_side = 'train' AND ticket != '')")
    ticket_exprs = {
        "train_companions": companion_flag,
        "survivors": companion_flag * F.col("label"),
    }
    input_exprs = {"identical_companions": companion_flag}
    is_skewed = F.col("ticket").isin(
        find_skewed_keys(df.filter("split_side = 'test'"), "ticket", split.test_rows)
    )
    non_skewed_df = _sum_with_window(df.filter(~is_skewed), ticket_exprs, input_exprs)
    skewed_df = _sum_with_salting(df.filter(is_skewed), ticket_exprs, input_exprs)
    return non_skewed_df.unionByName(skewed_df).selectExpr(
        "passenger_id",
        "label",
        "train_companions",
        "try_divide(survivors, train_companions) AS companion_survival_rate",
        "identical_companions",
    )


def find_split_changes(
    before_df: DataFrame, after_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Return the passengers whose split assignment differs between two feature tables.

    An assignment is 'train', 'test', 'unusable' or 'absent'. `has_change` flags passengers in `changed_df`; the others
    moved because their class's split boundary shifted. The three sources are unioned and grouped in a single shuffle.
    """
    tables = {"side_before": before_df, "side_after": after_df}
    combined_df = changed_df.selectExpr("passenger_id", "true AS has_change")
    for sides_df in run_concurrently(
        before_df.sparkSession,
        [partial(_assign_split_sides, table, name) for name, table in tables.items()],
    ):
        combined_df = combined_df.unionByName(sides_df, allowMissingColumns=True)
    passengers_df = combined_df.groupBy("passenger_id").agg(
        *aliased_exprs(
            **{name: f"coalesce(max({name}), 'absent')" for name in tables},
            has_change="count(has_change) > 0",
        )
    )
    return passengers_df.filter("side_before != side_after")


def _sum_with_window(
    df: DataFrame, ticket_exprs: dict[str, Column], input_exprs: dict[str, Column]
) -> DataFrame:
    """Return the test rows with no null inputs, adding sums per ticket and per (ticket, inputs) group.

    Rows with identical inputs tie in the window ordering, so both sets of sums share one shuffle and one sort.
    """
    ordered_window = Window.partitionBy("ticket").orderBy(*INPUT_NAMES)
    ticket_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {
        name: F.sum(expr).over(ticket_window) for name, expr in ticket_exprs.items()
    }
    sums |= {name: F.sum(expr).over(peer_window) for name, expr in input_exprs.items()}
    has_inputs = " AND ".join(f"{name} IS NOT NULL" for name in INPUT_NAMES)
    # Set the partition count to prevent AQE coalescing: these rows are several times larger in memory than in a shuffle.
    repartitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), "ticket")
    return (
        repartitioned_df.withColumns(sums)
        .filter("split_side = 'test'")
        .filter(has_inputs)
    )


def _sum_with_salting(
    df: DataFrame, ticket_exprs: dict[str, Column], input_exprs: dict[str, Column]
) -> DataFrame:
    """Compute the same sums as `_sum_with_window` for tickets too large for one task, at the cost of several shuffles."""
    salted_df = with_salt(df, "passenger_id")
    in_test = F.expr("split_side = 'test'")
    ticket_sums_df = aggregate_salted_groups(salted_df, ["ticket"], F.sum, ticket_exprs)
    input_sums_df = aggregate_salted_groups(
        salted_df,
        ["ticket", *INPUT_NAMES],
        F.sum,
        input_exprs | {"test_rows": in_test.cast("int")},
    )
    return (
        salted_df.filter(in_test)
        .join(ticket_sums_df, ["ticket", "salt"])
        .join(input_sums_df.filter("test_rows > 0"), ["ticket", "salt", *INPUT_NAMES])
        .drop("salt", "test_rows")
    )


def _assign_split_sides(features: DataFrame, name: str) -> DataFrame:
    assigned_df = split_holdout(features).rows.selectExpr(
        "passenger_id", f"split_side AS {name}"
    )
    return assigned_df.unionByName(
        features.filter(~is_usable(features)).selectExpr(
            "passenger_id", f"'unusable' AS {name}"
        )
    )
