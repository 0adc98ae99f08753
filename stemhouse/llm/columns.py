"""Native expressions and small DataFrame steps that several corpus operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from stemhouse.operators.shape import unique_column_name
from stemhouse.storage.scratch import Materialized

# Words lie between ASCII white space, which is also where Python's `bytes.split` cuts.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """The words of a text; none if it is null."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it, even inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """What tells documents apart even if ids are null or repeated. Equal rows share a key."""
    return struct("doc_id", xxhash64("text").alias("digest"))


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any that have their names."""
    name = unique_column_name(rows, "record")
    rows = rows.withColumn(name, record)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: col(name)[field] for field in fields}).drop(name)


def bounded_sample(held: Materialized, size: int, *identity: str) -> DataFrame:
    """At most `size` rows, and all if there are no more, picked by a hash of their identity."""
    draw = xxhash64(*identity)
    # Thinning first keeps the rows that meet in the final task near `size` in all.
    thinned = held.rows.filter(pmod(draw, lit(max(held.count, 1))) < size)
    return thinned.orderBy(draw).limit(size)
