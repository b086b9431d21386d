"""Backfill by replaying a stored table through a streaming job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, order_col: Column, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of ``df`` unchanged through ``job``, in batches of ascending ``order_col``.

    ``order_col`` must be numeric and non-null. Rows with equal values stay in the same micro-batch.
    The job stops after each micro-batch and resumes from its checkpoint for the next.
    """
    input_path = f"{job.folder}/inbox"
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = df.select(order_col.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    for lower, upper in pairwise([float("-inf"), *sorted(set(bounds)), float("inf")]):
        batch_df = df.filter((order_col > F.lit(lower)) & (order_col <= F.lit(upper)))
        batch_df.write.parquet(input_path, mode="append")
        job.start(input_path).awaitTermination()
    return job.result()
