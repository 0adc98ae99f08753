import pyarrow as pa
from pyspark.sql.functions import length, rpad

from stemhouse.llm.batches import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    limit_arrow_batch_size,
)


def test_tasks_receive_all_rows_in_batches_within_byte_limit(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(1000, numPartitions=1).select(
        rpad("id", 10_000, "x").alias("text")
    )

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    batch_sizes = texts.mapInArrow(measure_batches, "rows long, bytes long").collect()
    assert sum(batch.rows for batch in batch_sizes) == 1000
    assert max(batch.bytes for batch in batch_sizes) <= CHUNK_BYTES


def test_text_exceeding_batch_limit_is_not_truncated(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts = session.range(2, numPartitions=1).select(rpad("id", 3 * CHUNK_BYTES, "x"))
    result = texts.toDF("text").mapInArrow(lambda batches: batches, "text string")
    assert result.select(length("text")).collect() == [(3 * CHUNK_BYTES,)] * 2


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
