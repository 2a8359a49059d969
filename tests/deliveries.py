"""Helpers for supplying input batches to streaming jobs and injecting failures."""

from tests.builders import at, table


def deliver(job, *batches):
    """Append one Parquet file to each input feed, then run the job on all available data."""
    feed_paths = [f"{job.output}/feed{index}" for index in range(len(batches))]
    for feed_path, schema, rows in zip(feed_paths, job.feed_schemas, batches):
        table(job.spark, schema, rows).coalesce(1).write.mode("append").parquet(
            feed_path
        )
    job.catch_up(*feed_paths)


def fail_after(monkeypatch, target, method_name):
    """Patch a method to raise after it completes, simulating an application crash."""
    original = getattr(target, method_name)

    def call_then_raise(*args):
        original(*args)
        raise ConnectionError("made-up failure")

    monkeypatch.setattr(target, method_name, call_then_raise)


def make_request(second, seq, client=1, response=1.0):
    """Build a request log row."""
    return seq, at(second), client, "ns1", "a.", "A", response
