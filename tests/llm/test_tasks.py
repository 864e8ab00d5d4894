"""Tests that a Python worker releases a task's memory when the task finishes."""

import mmap
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from stopclock.llm.tasks import arrow_row_udf


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_task_memory_is_released_to_os(spark, monkeypatch):
    captured_funcs = []
    retained = []
    original_arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: captured_funcs.append(func)
        or original_arrow_udf(func, return_type),
    )

    def make_row_func():
        cache = [b"%d" % i * 1000 for i in range(10_000, 70_000)]
        # Keep some allocations alive after the task so that the freed memory is not all at the top of the heap.
        retained.extend(cache[999::1000])
        return lambda index: len(cache[index])

    arrow_row_udf(make_row_func, "bigint", F.col("id"))
    results = captured_funcs[0](
        iter([pa.StructArray.from_arrays([pa.array([0, 1])], ["input0"])])
    )
    assert next(results).to_pylist() == [5000, 5000]
    rss_during_task = get_rss_bytes()
    assert not list(results)
    assert rss_during_task - get_rss_bytes() > 200_000_000
