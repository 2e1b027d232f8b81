"""Tests that the operators use little memory outside the JVM heap."""

import tracemalloc

from tidecheck.llm.transducer import MergeTransducer


def test_transition_table_peak_memory_is_under_64_mib():
    tracemalloc.start()
    try:
        MergeTransducer({bytes([byte]): byte for byte in range(256)})
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 64 << 20
