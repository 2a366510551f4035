"""Top-k, head/tail and sampling operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.operators.cleaning import union_with_source
from millrace.operators.joins import lookup_join

_HASH_RANGE = 2**62


def top_k(
    df: DataFrame, k: int, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order_by``, per group or overall, with the rank as ``place``.

    Each task keeps its local top ``k`` per group before the shuffle, so groups can be any size.
    Spark does this only for small ``k``; for larger ``k``, groups are pre-filtered per partition.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged_df = df.withColumn("_part", F.spark_partition_id())
        local_rank = F.row_number().over(
            Window.partitionBy(*by, "_part").orderBy(*order_by)
        )
        df = (
            tagged_df.withColumn("_part", local_rank)
            .filter(F.col("_part") <= k)
            .drop("_part")
        )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    top_df = df.withColumn("place", rank).filter(F.col("place") <= k)
    return top_df.withColumn("place", F.col("place").cast("long"))


def head_tail(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first and last ``n`` distinct rows, ranked by ``place`` per ``table_end``.

    These rows must have one of the first or last ``n`` distinct values of the leading sort column,
    so only those candidates are deduplicated.
    """

    def get_top_distinct(direction) -> DataFrame:
        top_keys_df = (
            df.select(order_by[0]).distinct().orderBy(direction(order_by[0])).limit(n)
        )
        candidates_df = lookup_join(
            df, F.broadcast(top_keys_df), order_by[:1], "left_semi", match_nulls=True
        )
        return top_k(
            candidates_df.distinct(), n, [direction(column) for column in order_by]
        )

    return union_with_source(
        {
            "head": get_top_distinct(F.asc_nulls_last),
            "tail": get_top_distinct(F.desc_nulls_first),
        },
        "table_end",
    )


def sample_rows(df: DataFrame, n: int, keys: Sequence[str], seed: int) -> DataFrame:
    """Sample ``n`` keys uniformly (or all keys if there are fewer), returning one row per key.

    Selects the ``n`` keys with the lowest seeded hash, so the sample is independent of row order,
    partitioning and duplicates. Only rows below a hash threshold are shuffled; the threshold is
    raised until it covers at least ``n`` distinct keys.
    """
    hashed_df = df.withColumn(
        "_draw", F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_RANGE))
    )
    fraction = 2 * n / max(df.count(), 1)
    while fraction < 1:
        candidates_df = hashed_df.filter(F.col("_draw") < int(fraction * _HASH_RANGE))
        if candidates_df.select(*keys).distinct().count() >= n:
            hashed_df = candidates_df
            break
        fraction *= 4
    return (
        hashed_df.dropDuplicates(list(keys))
        .orderBy("_draw", *keys)
        .limit(n)
        .drop("_draw")
    )
