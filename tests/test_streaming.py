"""Streaming jobs equal their batch definitions, whatever the file arrival and batching."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from beatline.plans import sql_text
from beatline.session import fresh_dir
from beatline.streaming import jobs


def _land_in_pieces(src_root: str, table: str, pieces: int, others: list[str]) -> str:
    """Copy a table into a new folder as several files in reversed row order, plus whole side tables."""
    folder = tempfile.mkdtemp(prefix="beatline-landing-")
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    data = data.take(list(reversed(range(data.num_rows))))
    step = max(1, -(-data.num_rows // pieces))
    for i in range(pieces):
        part = data.slice(i * step, step)
        if part.num_rows:
            pq.write_table(part, os.path.join(folder, f"{table}-{i:03d}.parquet"))
    for other in others:
        pq.write_table(pq.read_table(os.path.join(src_root, f"{other}.parquet")), os.path.join(folder, f"{other}.parquet"))
    return folder


def test_repeats_are_caught_batches_later(spark, root, monkeypatch):
    """The last of four files repeats the first one, two batches after it."""
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 1)
    folder = tempfile.mkdtemp(prefix="beatline-landing-")
    data = pq.read_table(os.path.join(root, "arrhythmia_train.parquet"))
    for i, start in enumerate((0, 20, 40, 0)):
        pq.write_table(data.slice(start, 20), os.path.join(folder, f"arrhythmia_train-{i}.parquet"))
        os.utime(os.path.join(folder, f"arrhythmia_train-{i}.parquet"), (1e9 + i, 1e9 + i))
    pq.write_table(pq.read_table(os.path.join(root, "arrhythmia_test.parquet")).slice(0, 5),
                   os.path.join(folder, "arrhythmia_test.parquet"))
    rows = jobs.stream_validate_beats(spark, folder, store=fresh_dir(spark, "test-repeats")).where("split = 'train'").collect()
    passed = [r["beat_id"] for r in rows if r["status"] == "ok"]
    assert len(rows) == 80 and len(passed) > 40 and len(passed) == len(set(passed))
