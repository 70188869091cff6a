"""Lab measurements as a stream: continuous cleansing, running per-test
counts and hourly event-time counts.

Sources are Parquet files arriving in a folder (or matching a glob); every
query keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off without losing or repeating rows. The cleansing rules are
the batch ones from ``carelake.plans.cleansing``; nothing is restated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.plans.cleansing import LAB_ROWS_KEPT_SQL, clean_labevents, lab_rows_kept
from carelake.sources.schemas import RAW_TYPES


def _ddl(table: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in RAW_TYPES[table].items())


# Files taken per micro-batch unless the caller says otherwise, so that a
# large backlog is worked off in bounded batches rather than one huge one.
MAX_FILES_PER_TRIGGER = 1000


def raw_stream(spark: SparkSession, table: str, source: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream of Parquet files, oldest file first, with
    the declared columns of that table (file streams need a fixed schema)."""
    return (spark.readStream.schema(_ddl(table))
            .option("latestFirst", "false")
            .option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_TRIGGER))
            .parquet(source))


def start_query(writer, available_now: bool, processing_time: str | None):
    """Starts a stream writer: run until the source is drained (available-now)
    or keep running with a processing-time trigger."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def cleanse_lab_stream(spark: SparkSession, source: str, items: DataFrame, sink: str,
                       checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cleanses arriving lab rows and appends them to the Parquet table
    ``sink``. The file sink commits each micro-batch exactly once, and the
    dictionary ``items`` is joined as a static (broadcast) side."""
    cleansed = clean_labevents(raw_stream(spark, "labevents", source, max_files_per_trigger), items)
    writer = (cleansed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return start_query(writer, available_now, processing_time).start(sink)


def _replace_with(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each batch carries the complete current result, so replaying an
        # epoch after a failure rewrites the same table.
        batch.write.mode("overwrite").parquet(sink)
    return write


def lab_item_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running rows and latest ``charttime`` per test over kept lab rows.

    The counts live in the checkpointed state store; after every micro-batch
    the full per-test table (one row per test) replaces ``sink``.
    """
    counts = (lab_rows_kept(raw_stream(spark, "labevents", source, max_files_per_trigger))
              .groupBy("itemid")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.max("charttime").alias("last_charttime")))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_with(sink))
              .option("checkpointLocation", checkpoint))
    return start_query(writer, available_now, processing_time).start()


def lab_hourly_counts_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             lateness: str = "2 hours", available_now: bool = True,
                             processing_time: str | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Kept lab rows per test and wall-clock hour of the zone-free ``charttime``.

    Each micro-batch writes its own counts to ``sink``; :func:`read_hourly_counts`
    adds them up, so the totals don't depend on how files fall into batches. Rows
    of an hour that ended more than ``lateness`` before the latest hour of earlier
    batches are counted as late as well. Rows without a time have no hour. A
    batch that is replayed after a failure replaces its own counts.
    """
    rows = lab_rows_kept(raw_stream(spark, "labevents", source, max_files_per_trigger))
    hour = F.to_date("charttime").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("charttime"))
    hours = rows.where("charttime IS NOT NULL").select("itemid", hour.alias("hour_start"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        latest = None
        if epoch_id:
            earlier = session.read.schema(_HOURLY).parquet(sink).where(F.col("batch") < epoch_id)
            latest = earlier.agg(F.max("hour_start")).first()[0]
        late = F.lit(False) if latest is None else (
            F.col("hour_start") < F.lit(str(latest)).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}"))
        (batch.groupBy("hour_start", "itemid")
         .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("late_rows"))
         .write.mode("overwrite").parquet(f"{sink}/batch={epoch_id}"))

    writer = hours.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer, available_now, processing_time).start()


_HOURLY = "hour_start timestamp_ntz, itemid long, n_rows long, late_rows long, batch long"


def read_hourly_counts(spark: SparkSession, sink: str, lateness: str = "2 hours") -> DataFrame:
    """Rows and late rows per hour and test over all batches so far; ``closed``
    tells whether the lateness allowance of the hour has passed."""
    counts = spark.read.schema(_HOURLY).parquet(sink)
    latest = counts.agg(F.max("hour_start").alias("latest"))
    return (counts.groupBy("hour_start", "itemid")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("late_rows").alias("late_rows"))
            .join(F.broadcast(latest))
            .select("hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
                    "itemid", "n_rows", "late_rows",
                    (F.col("hour_start") < F.col("latest") - F.expr(f"INTERVAL {lateness}")).alias("closed")))


# DuckDB restatement of the final per-test counts over the whole extract.
LAB_ITEM_COUNTS_SQL = f"""
SELECT itemid, count(*) AS n_rows, max(charttime) AS last_charttime
FROM ({LAB_ROWS_KEPT_SQL}) GROUP BY itemid
"""
