"""Structured Streaming jobs that keep stored tables current as files arrive.

Every job reads a folder as a file stream and handles each micro-batch in
``foreachBatch``, writing only what that batch adds under the batch's own
number (a count delta, a record-state delta, or the batch's new distinct
updates).  The stream's checkpoint records which files each batch took; when a
job stops and restarts, an unfinished batch is replayed with the same files and
the same number, so it rewrites the same folder and nothing is lost or counted
twice.  Counts and record state fold their deltas into a new base every few
batches, which keeps reads cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runestat.operators import keywords, updates
from runestat.operators.joins import join_small
from runestat.sources import count_table, state_table, versioned

COUNT_SCHEMA = "category string, level int, keyword string, n bigint"


def file_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------- keyword counts


COUNT_KEYS = ["category", "level", "keyword"]


def keyed_line_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep ``table_root`` (a base plus per-batch deltas) equal to the counts of every file seen.

    Each batch writes only its own counts; every ``compact_every`` batches the
    deltas are summed into a new base.  Read the table with :func:`keyed_line_counts`.
    """
    count_table.init(spark, table_root, spark.createDataFrame([], COUNT_SCHEMA))

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        count_table.write_batch(table_root, b, keywords.count_keyed_lines(batch))
        if b % compact_every == 0:
            count_table.compact(spark, table_root, COUNT_KEYS, b)

    stream = file_stream(spark, source_dir, "value string", fmt, files_per_batch).select("value")
    return _run(stream, handle, checkpoint, available_now)


def keyed_line_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The counts kept by :func:`keyed_line_counts_stream`, after every committed batch."""
    return count_table.read_counts(spark, table_root, COUNT_KEYS)


# ---------------------------------------------------------------- record state


def record_state_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep ``table_root`` (a base plus per-batch deltas) as the latest state of every id.

    Each batch writes only its own winning rows; every ``compact_every``
    batches the deltas are folded into a new base.  Tombstones are kept.
    """
    empty = updates.initial_state(spark.createDataFrame([], schema).select("id", *updates.FIELDS))
    state_table.init(spark, table_root, empty)

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch_id + 1
        state_table.write_batch(spark, table_root, b, batch)
        if b % compact_every == 0:
            state_table.compact(spark, table_root, b)

    stream = file_stream(spark, source_dir, schema, "parquet", files_per_batch)
    return _run(stream, handle, checkpoint, available_now)


def latest_record_state(state: DataFrame) -> DataFrame:
    """(id, classname, level, scraped_at) of every id whose latest update is not a deletion."""
    return state.where(~F.col("deleted")).select(
        "id", "classname", "level", F.col("last_scraped_at").alias("scraped_at")
    )


# ---------------------------------------------------------------- scrape activity


def scrape_activity_stream(
    spark: SparkSession,
    source_dir: str,
    table_root: str,
    checkpoint: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's new distinct updates to ``table_root/batch_id=<b>/day=<d>``.

    Rows already stored by earlier batches (same id and scrape time) are left
    out; the earlier batches are read only for the days the batch touches.
    Late rows are always kept: there is no watermark.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = updates.activity_rows(batch)
        if _has_data(spark, table_root):
            prior = _stored_activity(spark, table_root).where(F.col("batch_id") < batch_id)
            days = rows.select("day").distinct()
            prior = join_small(prior, days, "day", "left_semi").select("id", "scraped_at")
            rows = rows.join(prior, ["id", "scraped_at"], "left_anti")
        out = f"{table_root.rstrip('/')}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("day").parquet(out)

    return _run(file_stream(spark, source_dir, schema, "parquet", files_per_batch), handle, checkpoint, available_now)


def _has_data(spark: SparkSession, root: str) -> bool:
    fs, path, _ = versioned.filesystem(spark, root)
    return bool(fs.exists(path)) and len(fs.listStatus(path)) > 0


# Rows stored by the activity stream, partition columns last.
ACTIVITY_SCHEMA = "id bigint, scraped_at timestamp, deleted boolean, late boolean, batch_id int, day date"


def _stored_activity(spark: SparkSession, table_root: str) -> DataFrame:
    # An explicit schema: a first batch that stopped part-way leaves a folder with no data files.
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(table_root)


def scrape_activity(spark: SparkSession, table_root: str) -> DataFrame:
    """Daily activity over everything the activity stream has stored."""
    stored = _stored_activity(spark, table_root).select("id", "scraped_at", "day", "deleted", "late")
    return updates.daily_activity(stored)
