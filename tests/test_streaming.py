"""Streaming jobs fed in arrival order across several micro-batches and a
restart: the final results equal the batch definitions."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from storeworks.plans import catalog
from storeworks.sql import reference_sql

from .compare import assert_same

SOURCE = "sf0.01"
CHUNKS = 4


def _stage(src: str, dst: str, upto: int) -> None:
    """Copy the tables into ``dst`` as folders of files; the log arrives in
    id order as ``CHUNKS`` files, of which the first ``upto`` are present."""
    log = pq.read_table(os.path.join(src, "task_status_history.parquet")).sort_by("id")
    folder = os.path.join(dst, "task_status_history.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-log.num_rows // CHUNKS)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(log.slice(i * size, size), path)
    for t in ("recruitment_requests", "service_tasks", "specializations"):
        folder = os.path.join(dst, f"{t}.parquet")
        if not os.path.exists(folder):
            os.makedirs(folder)
            pq.write_table(pq.read_table(os.path.join(src, f"{t}.parquet")), os.path.join(folder, "part-000.parquet"))


@pytest.mark.parametrize("job,table,order", [("stream_notifications_late", "live_feed", [("arrived_at", "ascending"), ("delivery_id", "ascending")]),
                                             ("stream_notifications", "task_status_history", [("id", "ascending")])])
def test_stream_goes_on_when_files_arrive_and_restarts_when_they_change(spark, job, table, order):
    src = os.path.join(os.environ["TEST_DATA_DIR"], SOURCE)
    data = tempfile.mkdtemp(prefix="stream-case-")
    _stage(src, data, upto=0)
    rows = pq.read_table(os.path.join(src, f"{table}.parquet")).sort_by(order)
    folder, half = os.path.join(data, f"{table}.parquet"), rows.num_rows // 2
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows.slice(0, half), os.path.join(folder, "part-000.parquet"))
    first = getattr(catalog, job)(spark, data)
    before = first.count()
    paths = set(first.inputFiles())
    pq.write_table(rows.slice(half), os.path.join(folder, "part-001.parquet"))
    both = getattr(catalog, job)(spark, data)
    assert before < both.count() and paths < set(both.inputFiles())
    assert_same(both, src, reference_sql()[job])
    pq.write_table(rows.slice(0, 0), os.path.join(folder, "part-001.parquet"))
    assert getattr(catalog, job)(spark, data).count() == before
