import resource
from pathlib import Path

import pyarrow as pa

from tallymart.llm.corpus import release_memory


def get_rss_megabytes() -> float:
    return (
        int(Path("/proc/self/statm").read_text().split()[1])
        * resource.getpagesize()
        / 2**20
    )


def test_release_memory_returns_fragmented_free_memory_to_os():
    buffers = [pa.py_buffer(b"x" * size) for size in [2**16] * 2000]
    buffers = buffers[19::20]
    rss_before = get_rss_megabytes()
    release_memory()
    assert rss_before - get_rss_megabytes() > 80
