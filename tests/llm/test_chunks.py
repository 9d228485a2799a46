"""Tests for splitting a task's documents into chunks."""

from unittest.mock import Mock

import pyarrow as pa

from larder.llm.documents import iter_text_chunks


def test_releases_unused_memory_after_each_batch(monkeypatch):
    batches = [pa.record_batch({"text": ["ab", "cd", "ef"]})] * 2
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    assert [chunk["text"].to_pylist() for chunk in iter_text_chunks(batches, 4)] == [
        ["ab", "cd"],
        ["ef"],
    ] * 2
    assert pool.release_unused.call_count == 2
