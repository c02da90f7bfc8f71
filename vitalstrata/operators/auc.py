"""Exact area under the ROC curve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from vitalstrata.functions.quoting import sql_name

# Cast to double because the product of two counts can overflow 64 bits.
_PAIR_COUNT_SQL = "double(n_positive) * n_negative"


def roc_auc(
    scored: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``roc_auc`` per group from ``score`` and the boolean ``actual``.

    The AUC is the fraction of positive-negative pairs that are concordant, with ties counting as half
    (Hanley and McNeil, 1982). It is null if either class is absent. Columns in ``sum_cols`` are summed in
    the same aggregation to avoid a second pass over the data.

    To avoid materializing pairs or sorting a whole group in one task, rows are aggregated by score and the
    distinct scores are range-partitioned. Pairs are counted first within each partition, then across
    partitions using the partition totals.
    """
    agg_exprs = [
        "count_if(actual) AS n_positive",
        "count_if(NOT actual) AS n_negative",
        *_sum_exprs(sum_cols),
    ]
    by_score = scored.groupBy(*group_cols, "score").agg(*map(expr, agg_exprs))
    partitioned = by_score.repartitionByRange(*group_cols, "score").selectExpr(
        "*", "spark_partition_id() AS _slice", f"{_PAIR_COUNT_SQL} / 2 AS _wins"
    )
    by_partition = _sum_concordant_pairs(
        partitioned, [*group_cols, "_slice"], "score", sum_cols
    )
    by_group = _sum_concordant_pairs(by_partition, group_cols, "_slice", sum_cols)
    return by_group.selectExpr(
        "* EXCEPT (_wins)", f"try_divide(_wins, {_PAIR_COUNT_SQL}) AS roc_auc"
    )


def _sum_concordant_pairs(
    counts: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Aggregate each group, adding the concordant pairs between each row's positives and all preceding negatives."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_sql = (
        "sum(_wins + double(n_positive) * coalesce(_negatives_before, 0)) AS _wins"
    )
    return (
        counts.withColumn(
            "_negatives_before", F.sum("n_negative").over(preceding_window)
        )
        .groupBy(*group_cols)
        .agg(
            *map(
                expr,
                [*_sum_exprs(["n_positive", "n_negative", *sum_cols]), concordant_sql],
            )
        )
    )


def _sum_exprs(names: Sequence[str]) -> list[str]:
    return [f"sum({name}) AS {name}" for name in map(sql_name, names)]
