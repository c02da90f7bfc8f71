"""Shuffle partition sizing to keep the subsequent sort from spilling to disk."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length

from vitalstrata.functions.quoting import sql_name

SORT_BYTES = 48 * 2**20

# Partitions smaller than this are not worth the task overhead, even on an idle core.
_MIN_BYTES = 4 * 2**20
_FIELD_BYTES = 16


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the number of partitions needed for each task to sort at most about ``SORT_BYTES``.

    Scans ``rows`` once and assumes a flat schema. Adaptive query execution relies on compressed sizes, which
    greatly underestimate the in-memory size of repetitive records.
    """
    string_sizes = (
        coalesce(octet_length(sql_name(name)), lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    total_bytes = (
        rows.agg(
            F.sum(sum(string_sizes, lit(_FIELD_BYTES * len(rows.columns))))
        ).first()[0]
        or 0
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(total_bytes / SORT_BYTES), min(total_bytes // _MIN_BYTES, cores), 1
    )
