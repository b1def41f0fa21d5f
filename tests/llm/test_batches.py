"""Tests for the size limit on text batches sent to Python workers."""

from filingpulse.llm import batches


def test_batches_of_long_texts_respect_byte_limit(spark):
    texts_df = (
        spark.newSession()
        .range(0, 400, 1, 1)
        .selectExpr("rpad(id, 100000, 'x') AS text")
    )

    def count_batch_rows(column):
        return [([len(column)],)]

    counts_df = batches.map_chunks(
        texts_df, count_batch_rows, "rows long", chunk_bytes=1 << 30
    )
    counts = [row.rows for row in counts_df.collect()]
    assert sum(counts) == 400 and max(counts) <= batches.BATCH_BYTES // 100_000 + 1
