"""Fixed-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2 ** 15 registers give a standard error of 0.6%, so an estimate is practically always within 5%.
REGISTER_BITS = 15


def fingerprint(value: Column | str) -> Column:
    """Return a null-preserving 64-bit hash, as sketches accept few types and skip empty strings.

    Select it before aggregating: inside the aggregate it would run without code generation.
    """
    return when(isnotnull(value), xxhash64(value))


def distinct_sketch(fingerprints: Column | str) -> Column:
    """Aggregate the non-null fingerprints into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(fingerprints, REGISTER_BITS)
