"""Consecutive row numbers without a global sort."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, when, xxhash64

from vitalstrata.operators.sizing import estimate_sort_partitions

BUCKETS_PER_PARTITION = 64
MAX_BUCKETS = 2**20

# A bucket is skewed if it is several times the mean bucket size and has enough rows to matter.
_SKEW_FACTOR = 4
_SKEW_MIN_ROWS = 1000


def number_rows(
    df: DataFrame,
    key: str,
    output_col: str,
    after: int = 0,
    cluster_by: str | None = None,
) -> DataFrame:
    """Prepend ``output_col`` with unique row numbers from ``after + 1`` to ``after + N``.

    ``key`` must be unique so that its hash distributes rows evenly across buckets. Rows are numbered within
    each bucket and offset by the total size of the preceding buckets. Only the bucket sizes are processed in a
    single task and broadcast; the bucket count scales with the session's shuffle partitions, not the data, and
    is capped at ``MAX_BUCKETS``. Numbering is deterministic across task retries and file layouts.

    For a table that will be written, ``cluster_by`` co-locates related rows in the same shuffle, which reduces
    file sizes and the cost of later aggregations on that column. Skewed buckets are still distributed by ``key``.
    In this mode the input size is estimated eagerly, and the buckets are repartitioned so each sort fits in memory.
    """
    num_buckets = _bucket_count(df.sparkSession)
    if cluster_by:
        bucketed = _assign_clustered_buckets(df, key, cluster_by, num_buckets)
    else:
        bucketed = df.withColumn("_bucket", _hash_bucket(key, num_buckets))
    cumulative_window = Window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = (
        bucketed.groupBy("_bucket")
        .count()
        .select(
            "_bucket",
            (F.sum("count").over(cumulative_window) - col("count") + after).alias(
                "_offset"
            ),
        )
    )
    if cluster_by:
        bucketed = bucketed.repartition(
            min(estimate_sort_partitions(df), num_buckets), "_bucket"
        )
    bucket_window = Window.partitionBy("_bucket").orderBy(
        [cluster_by, key] if cluster_by else key
    )
    ranked = bucketed.withColumn("_rank", F.row_number().over(bucket_window))
    row_number = (col("_offset") + col("_rank")).alias(output_col)
    return ranked.join(broadcast(offsets), "_bucket").select(row_number, *df.columns)


def _bucket_count(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(num_partitions * BUCKETS_PER_PARTITION, MAX_BUCKETS)


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(num_buckets))


def _assign_clustered_buckets(
    df: DataFrame, key: str, cluster_by: str, num_buckets: int
) -> DataFrame:
    cluster_bucket = _hash_bucket(cluster_by, num_buckets)
    key_bucket = _hash_bucket(key, num_buckets)
    mean_size = F.sum("count").over(Window.partitionBy()) / num_buckets
    bucket_sizes = (
        df.groupBy(cluster_bucket.alias("_crowded"))
        .count()
        .withColumn("share", mean_size)
    )
    skewed = bucket_sizes.filter(
        col("count") > _SKEW_FACTOR * col("share") + _SKEW_MIN_ROWS
    ).select("_crowded")
    flagged = df.join(broadcast(skewed), cluster_bucket == col("_crowded"), "left")
    return flagged.withColumn(
        "_bucket", when(isnull("_crowded"), cluster_bucket).otherwise(key_bucket)
    )
