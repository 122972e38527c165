"""Row selection, aggregation and monthly time series helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOTAL_LABEL = "all"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames in one shuffle. They must have one row per key and share no other columns."""
    unioned = union_all(dfs)
    return unioned.groupBy(key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != key)
    )


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and `order_by` columns of each group's last row, using partial aggregation before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("last"))
        .select(*keys, "last.*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows, ranked in `place`. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def with_total(df: DataFrame, label_col: str) -> DataFrame:
    """Emit each row under both its own label and `all`, so a single aggregation also produces totals."""
    return df.withColumn(label_col, F.explode(F.array(label_col, F.lit(TOTAL_LABEL))))


def explode_literals(values: Iterable[str | int]) -> Column:
    """Return a column that explodes a short list of literals into one row per value."""
    return F.explode(F.lit(list(values)))


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into rows of (keys, metric, value)."""
    values = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return df.select(*keys, *values).unpivot(
        list(keys), list(metrics), "metric", "value"
    )


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Fill gaps in each `month_end` series with zero counts.

    A series has one row per calendar month regardless of data volume, so a plain window is sufficient.
    """
    next_month_end = F.lead("month_end").over(
        Window.partitionBy(*keys).orderBy("month_end")
    )
    months_covered = F.coalesce(
        F.months_between(next_month_end, "month_end").cast("int"), F.lit(1)
    )
    return (
        monthly.withColumn("months_covered", months_covered)
        .withColumn("step", F.expr("explode(sequence(0, months_covered - 1))"))
        .selectExpr(
            *keys,
            "last_day(add_months(month_end, step)) AS month_end",
            *(
                f"if(step = 0, {count_col}, 0) AS {count_col}"
                for count_col in count_cols
            ),
        )
    )


def count_monthly(
    df: DataFrame, keys: Sequence[str], count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate rows by `keys` and `month_end`, filling missing months with zeros."""
    monthly = df.groupBy(*keys, "month_end").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return fill_missing_months(monthly, keys, list(count_exprs))


def count_label_combinations(
    df: DataFrame,
    keys: Sequence[str],
    label_values: Mapping[str, Sequence[str]],
    count_col: str,
    weight: str = "1",
) -> DataFrame:
    """Compute each group's weighted row count for every combination of `label_values`, including zero counts."""
    observed_labels = [f"{label} AS seen_{label}" for label in label_values]
    counts = df.groupBy(*keys, *map(F.expr, observed_labels)).agg(
        F.expr(f"sum({weight}) AS count")
    )
    for label, values in label_values.items():
        counts = counts.withColumn(label, explode_literals(values))
    labels_match = " AND ".join(f"{label} = seen_{label}" for label in label_values)
    return counts.groupBy(*keys, *label_values).agg(
        F.expr(f"sum(if({labels_match}, count, 0))").alias(count_col)
    )
