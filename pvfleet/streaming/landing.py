"""Streaming enrichment when both the readings and the weather arrive as streams.

Both streams are landed exactly once into tables keyed by batch id (a
replayed batch overwrites its own partition).  A reading's nearest weather
can change whenever a weather row arrives within the tolerance, even after
the reading, so the enrichment is computed over the landed tables with the
nearest-time join: it is current with everything that has arrived, and
after both streams end it equals the batch job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pvfleet.operators.asof import nearest_asof
from pvfleet.operators.enrich import Feed

READINGS = "readings"
WEATHER = "weather"


class Lander:
    """``foreachBatch`` handler appending a micro-batch under ``batch_id=N``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(self.path, f"micro_batch={batch_id}")
        batch.write.mode("overwrite").parquet(target)


def land(stream: DataFrame, folder: str, name: str, checkpoint: str,
         available_now: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(Lander(os.path.join(folder, name)))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def enriched(spark: SparkSession, folder: str, tolerance: str = "15min",
             columns: tuple[str, ...] = ("ambient_temp", "wind_speed", "humidity")) -> DataFrame:
    """Landed readings with the nearest landed weather (smallest ``seq`` per time)."""
    readings = spark.read.parquet(os.path.join(folder, READINGS)).drop("micro_batch")
    weather = spark.read.parquet(os.path.join(folder, WEATHER)).drop("micro_batch")
    feed = Feed(weather.select("seq", "timestamp", *columns))
    return nearest_asof(readings, feed.deduplicated(list(columns)), tolerance, value_cols=list(columns))
