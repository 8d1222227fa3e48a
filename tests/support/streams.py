"""Helpers for supplying streaming input and simulating micro-batch replay after a failure."""

from pathlib import Path

from tests.support.rows import make_df
from tillwatch.streaming.feeds import read_parquet_stream


def append_to_stream(spark, source_dir, schema, rows):
    """Append rows to a Parquet source directory and return a streaming DataFrame that reads it."""
    make_df(spark, schema, rows).write.parquet(source_dir, mode="append")
    return read_parquet_stream(spark, source_dir, schema)


def with_lost_commit(job, checkpoint_dir):
    """Wrap a job to delete its second micro-batch's commit and restart, forcing a replay of that batch."""

    def run(*sources):
        query = job(*sources)
        query.awaitTermination()
        commits_dir = Path(checkpoint_dir, "commits")
        if sorted(path.name for path in commits_dir.glob("[0-9]*")) != ["0", "1"]:
            return query
        for name in ("1", ".1.crc"):
            (commits_dir / name).unlink()
        return job(*sources)

    return run
