"""Tests that Python workers release memory after a task."""

import pyarrow as pa

from feedrank.llm import batches


def test_memory_is_released_once_after_the_last_slice(spark, monkeypatch):
    events = []
    original_release = batches.release_memory
    texts = pa.array(["a", "b"])
    monkeypatch.setattr(
        batches,
        "release_memory",
        lambda: events.append("released") or original_release(),
    )
    column_task = batches.sliced_udf(lambda column: column, "string").func(
        [texts, texts]
    )
    for task in (
        column_task,
        batches.iter_text_slices([pa.record_batch({"text": texts})] * 2),
    ):
        for _ in task:
            events.append("slice")
    assert events == ["slice", "slice", "released"] * 2
