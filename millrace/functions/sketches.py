"""Approximate distinct counts in fixed memory, using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column

# 2**14 buckets give a standard error of 0.8%, so a 5% error is six standard errors.
_BUCKET_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate: build a sketch of the non-null values that ``hll_union_agg`` can merge.

    Values are hashed first because the sketch supports few types and would skip empty strings.
    """
    value = as_column(value)
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), _BUCKET_BITS)


def distinct_estimate(value: ColumnOrName) -> Column:
    """Aggregate: estimate the number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(value))
