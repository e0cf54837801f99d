"""Replay a stored table through a streaming job to backfill history or test a deployment."""

import math
from collections.abc import Callable, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame

from coaudience.filesystem import HadoopDirectory
from coaudience.streaming.job import StreamingJob
from coaudience.workspace import make_scratch_path


def replay(
    df: DataFrame,
    job_factory: Callable[[], StreamingJob],
    batches_per_run: Sequence[int] = (2, 1),
) -> DataFrame:
    """Stream all rows of ``df``, unchanged, through a job and return its stored result.

    The rows are hash-partitioned into batches of files. For each entry of ``batches_per_run``,
    that many batches are moved to the input directory, and a new job instance resumes from the
    checkpoint, processes the available data and stops.
    """
    spark = df.sparkSession
    replay_dir = HadoopDirectory(spark, make_scratch_path(spark, "replay"))
    batch_expr = f"pmod(xxhash64(monotonically_increasing_id()), {sum(batches_per_run)}) AS batch"
    df.selectExpr("*", batch_expr).write.partitionBy("batch").parquet(
        replay_dir / "waiting"
    )
    replay_dir.make("inbox")

    batch_ids = count()
    for num_batches in batches_per_run:
        num_files = sum(
            _move_batch_to_input(replay_dir, batch_id)
            for batch_id in islice(batch_ids, num_batches)
        )
        reader = spark.readStream.schema(df.schema).options(
            maxFilesPerTrigger=max(1, math.ceil(num_files / num_batches)),
            recursiveFileLookup=True,
        )
        job_factory().start(reader.parquet(replay_dir / "inbox")).awaitTermination()
    return job_factory().result()


def _move_batch_to_input(replay_dir: HadoopDirectory, batch_id: int) -> int:
    """Move a batch to the input directory and return its file count."""
    num_files = len(replay_dir.glob(f"waiting/batch={batch_id}/part-*"))
    if num_files:
        replay_dir.move(f"waiting/batch={batch_id}", f"inbox/{batch_id}")
    return num_files
