"""A current admissions table kept up to date from a stream of deliveries.

The table holds one row per ``hadm_id``, dealt over a fixed number of parts by
a hash of it. Each micro-batch reads the parts that its admissions fall into,
merges both so that the largest ``row_id`` wins, and replaces these parts in
one step. A batch that is stopped leaves the table as it was, and one that is
replayed changes nothing, so a restart neither loses nor doubles a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.records import latest_by_key
from carelake.sources.store import current_parts, read_parts, replace_parts
from carelake.streaming.labs import raw_stream, start_query

# Parts of a new table. A batch rewrites the parts it touches, so a larger table
# wants more of them.
PARTS = 64


def merge_admissions(deliveries: DataFrame, target: str, parts: int = PARTS) -> None:
    """Merges a batch of deliveries into the table ``target``. Deliveries
    without ``hadm_id`` are left out. A table keeps the number of parts that it
    was begun with."""
    spark = deliveries.sparkSession
    existing = current_parts(spark, target)
    if existing:
        parts = int(next(iter(existing)).split("-")[1])
    part = F.format_string(f"%d-{parts}", F.pmod(F.xxhash64("hadm_id"), F.lit(parts)))
    latest = latest_by_key(deliveries, ["hadm_id"]).persist()
    try:
        touched = [r[0] for r in latest.select(part).distinct().collect()]  # at most ``parts``
        stored = [name for name in touched if name in existing]
        if stored:
            merged = latest_by_key(latest.unionByName(read_parts(spark, target, stored)), ["hadm_id"])
        else:
            merged = latest
        replace_parts(merged, part, target, touched)
    finally:
        latest.unpersist()


def admissions_upsert_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                             available_now: bool = True, processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merges admission deliveries arriving under ``source`` into ``target``."""
    writer = (raw_stream(spark, "admissions", source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: merge_admissions(batch, target))
              .option("checkpointLocation", checkpoint))
    return start_query(writer, available_now, processing_time).start()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current admissions: one row per ``hadm_id``, its latest delivery."""
    return read_parts(spark, target)
