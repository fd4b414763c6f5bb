"""Tests for Python worker memory: peak usage within a task and retention between tasks."""

import gc
import os
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from footfall.llm import packing, tokenizing, toxicity
from footfall.llm.batches import split_text_batches
from tests.llm.samples import generate_text

MB = 1 << 20


def trace_memory(func: Callable[[], object]) -> tuple[int, int]:
    """Run ``func`` and return the retained and peak bytes of Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_freed_task_memory_is_released_to_os():
    for _ in split_text_batches([pa.record_batch({"text": ["one part"]})]):
        arrays = [np.ones(MB // 16, np.uint8) for _ in range(16 * 100)]
        # Retain a few arrays to fragment the heap so that it cannot shrink automatically.
        arrays = arrays[::-16]
        rss_during_task = resident_bytes()
    assert rss_during_task - resident_bytes() > 50 * MB


def test_feature_hashing_has_low_peak_memory():
    texts = [generate_text(seed, 400) for seed in range(10)] * 80
    input_batch = pa.record_batch(
        {"doc_id": range(800), "text": texts, "toxic": [False] * 800}
    )
    batch_sizes = []
    _, peak_bytes = trace_memory(
        lambda: batch_sizes.extend(map(len, toxicity._hash_examples([input_batch])))
    )
    assert sum(batch_sizes) == len(texts)
    assert peak_bytes < 25 * MB


def test_fragment_cache_has_low_memory_overhead(word_tokenizer):
    text = generate_text(0, 100_000)
    encoder = tokenizing.Encoder(word_tokenizer)
    texts = pa.array([text])
    gc.collect()
    baseline_bytes = pa.total_allocated_bytes()
    retained_bytes, _ = trace_memory(lambda: encoder.encode(texts))
    retained_bytes += pa.total_allocated_bytes() - baseline_bytes
    assert retained_bytes < 64 * len(set(text.split()))


def test_token_ids_are_correct_after_cache_eviction(
    word_tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_FRAGMENTS", 100)
    monkeypatch.setattr(tokenizing, "_FRAGMENTS_PER_CALL", 7)
    encoder = tokenizing.Encoder(word_tokenizer)
    for seed in [*range(10), 9, 0]:
        text = f"{generate_text(seed, 60)} {'long' * 20}"
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(
            word_tokenizer, text
        )
        assert len(encoder._known) <= 160


def test_full_length_pieces_are_emitted_in_small_batches(word_tokenizer):
    row = {"doc_id": 1, "text": generate_text(0, 20_000), "prompt": "", "partition": 0}
    input_batch = pa.RecordBatch.from_pylist([row] * 40)
    batches = list(
        packing._pack_partition(
            word_tokenizer, 2, packing.SequenceLimits(), 4096, [input_batch]
        )
    )
    assert sum(batch.nbytes for batch in batches) > 6 * MB
    assert max(batch.nbytes for batch in batches) < 3 * MB
