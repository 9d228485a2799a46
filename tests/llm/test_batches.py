"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa

import corpus_pipeline


def test_encode_limits_arrow_batch_size(spark, small_dir):
    session = spark.newSession()
    docs = session.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('pea soup ', 1000) AS text"
    )
    corpus_pipeline.encode(session, docs, small_dir)

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    batches = docs.mapInArrow(
        get_batch_sizes, "n_rows bigint, n_bytes bigint"
    ).collect()
    assert sum(batch.n_rows for batch in batches) == 2000
    assert max(batch.n_bytes for batch in batches) < 5 * 2**20
