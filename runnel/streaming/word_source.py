"""An endless word stream that can be repeated exactly."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.plans.words import draw_words


def endless_words(vocabulary: DataFrame, seed: int, start: datetime, step_seconds: float = 1.0, rows_per_batch: int = 1000) -> DataFrame:
    """Words from ``vocabulary`` (``plans.words.clean_vocabulary``) as a stream of ``id``, ``ts`` and ``word``.

    Every micro-batch brings the next ``rows_per_batch`` ids, also after a
    restart, so one seed always gives the same rows.
    """
    source = vocabulary.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    return draw_words(source.load().select(F.col("value").alias("id")), vocabulary, seed, start, step_seconds)
