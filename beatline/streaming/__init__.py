"""The trial, run and beat jobs kept current by Structured Streaming.

Each job reads its table as a stream of arriving Parquet files and applies
every micro-batch with ``foreachBatch``: the batch is merged into a versioned
table whose version number is the batch id, so a batch replayed after a
failure lands on the same version, and every merge rule is idempotent. Runs
use ``trigger(availableNow=True)`` with a stable checkpoint folder, so a
restart resumes from the saved progress and processes only new files.
"""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """The DuckDB statement stored beside the streaming jobs as ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()
