"""Tests that Arrow batches sent to Python workers are capped unless the session sets a limit."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from tillflow.llm.batches import MAX_BATCH_BYTES, limit_arrow_batch_size

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 100_000


def test_long_text_batches_respect_byte_limit(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(0, 300, 1, 1).select(
        repeat(lit("x"), TEXT_BYTES).alias("text")
    )

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    batch_sizes = [
        batch.rows for batch in texts_df.mapInArrow(count_rows, "rows bigint").collect()
    ]
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) <= MAX_BATCH_BYTES // TEXT_BYTES + 1


def test_preserves_existing_session_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == "1m"
