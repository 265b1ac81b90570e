"""Landing small made-up tables as files, oldest first, for stream tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq


def land(folder: str, name: str, table: pa.Table, age_s: float) -> str:
    """Write one Parquet file whose modification time is ``age_s`` seconds ago."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    stamp = time.time() - age_s
    os.utime(path, (stamp, stamp))
    return path
