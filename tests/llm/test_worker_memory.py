"""Python workers are reused across tasks, so operators must minimize worker count and release unused memory."""

import os
from pathlib import Path

import numpy as np
from pyspark import TaskContext

from meterflow.llm import byte_pairs
from meterflow.llm.batches import releasing
from tests.support.compare import sorted_tuples


def _resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
        "SC_PAGE_SIZE"
    )


def test_encoding_uses_one_python_worker_per_task(rows, monkeypatch, tmp_path):
    docs = rows("documents", [(1, "ab ab")])
    map_in_arrow = type(docs).mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def wrapper(batches):
            (tmp_path / f"{TaskContext.get().taskAttemptId()}.{os.getpid()}").touch()
            return func(batches)

        return map_in_arrow(df, wrapper, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", traced_map_in_arrow)
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    assert sorted_tuples(byte_pairs.encode(docs, ranks)) == [(1, [256, 32, 256])]
    task_ids = [marker_file.stem for marker_file in tmp_path.iterdir()]
    assert task_ids and len(task_ids) == len(set(task_ids))


def test_task_releases_freed_memory_to_os():
    def allocate_arrays(batches):
        arrays = [np.ones(1 << 16, np.uint8) for _ in range(2048)]
        # Retain a few arrays so that fragmentation prevents the heap from shrinking automatically.
        yield _resident_bytes(), arrays[63::64]

    [(rss_during_task, _retained_arrays)] = releasing(allocate_arrays)(iter(()))
    assert rss_during_task - _resident_bytes() > 64 << 20
