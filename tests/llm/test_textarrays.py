"""The memory that work on many texts takes."""

import tracemalloc

import pyarrow as pa

from chainlens.llm.quality import _features


def test_memory_does_not_grow_with_a_batch():
    """Texts of 8 MB in one batch are worked on piece by piece."""
    texts = ["A few words, made up for this test. " * 28] * 8000
    batch = pa.RecordBatch.from_arrays([pa.array(range(8000)), pa.array(texts)], ["id", "text"])
    tracemalloc.start()
    try:
        assert sum(len(part) for part in _features(iter([batch]))) == 8000
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 110e6
