"""Limits on what written steps and broadcasts hold in memory."""

import pyarrow as pa

from chainlens.llm.staging import broadcast_within, stage


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 4000, 1, 1).selectExpr("repeat(cast(id AS string), 2000) AS text")
    got = [r.size for r in stage(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(got) > 20 << 20 and max(got) < 10 << 20


def test_only_short_tables_are_broadcast(spark):
    def hinted(rows):
        return "strategy=broadcast" in broadcast_within(spark.range(rows))._jdf.queryExecution().analyzed().toString()

    assert hinted(1000) and not hinted(300_000)
