"""Jobs that keep a stored records table and its keyword counts in step with re-scrapes.

The records state is a base plus per-batch deltas (see
:mod:`runestat.sources.state_table`), and so are the counts (see
:mod:`runestat.sources.count_table`): batch ``k`` of the counts holds the count
changes made by batch ``k`` of the records, so both tables read to the same
point describe each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runestat import workspace
from runestat.operators import keywords, updates
from runestat.functions.text import with_keyword_text
from runestat.operators.joins import join_small
from runestat.sources import count_table, files, state_table, versioned


COUNT_KEYS = ["category", "level", "keyword"]


def refresh_counts(spark: SparkSession, state_root: str, counts_root: str, batch_id: int) -> None:
    """Store the count changes that batch ``batch_id`` made to the records state.

    The counts of the batch's ids as they were before the batch are
    subtracted from their counts after it; only those ids are parsed again,
    never the whole table, and the stored state is merged once, for their
    rows before the batch.  The changes go to the counts table as the batch's
    delta, so reading the table after batch ``b`` gives a full recount of the
    records after batch ``b``.
    """
    winners = state_table.read_batch(spark, state_root, batch_id).where(F.col("id").isNotNull())
    before = state_table.read_state(spark, state_root, through=batch_id - 1)
    before = workspace.checkpointed(join_small(before, winners.select("id"), "id", "left_semi"))
    old = _counts_of(before)
    new = _counts_of(updates.merge_winners(before, winners))
    change = (
        new.unionByName(old.withColumn("n", -F.col("n")))
        .groupBy(*COUNT_KEYS)
        .agg(F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n") != 0)
    )
    count_table.write_batch(counts_root, batch_id, change)


def _counts_of(state: DataFrame) -> DataFrame:
    return keywords.count_record_keywords(updates.current_records(state))


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return files.read_table(spark, data_dir, "records"), files.read_table(spark, data_dir, "record_updates")


def _stored_records(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folders of the stored records of ``data_dir`` and of their counts, the present updates applied.

    The folders belong to the files of ``records``, so every run works on the
    same table, and updates that it has taken before aren't taken again.
    """
    records, batch = _tables(spark, data_dir)
    source = f"{data_dir.rstrip('/')}#{files.fingerprint(records)}"
    root = workspace.stable_dir(spark, "tables/records_state", source)
    state_table.init(spark, root, updates.initial_state(records))
    state_table.apply_once(spark, root, batch, files.fingerprint(batch))
    return root, workspace.stable_dir(spark, "tables/record_counts", source)


def apply_record_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into the stored records table and return its visible rows."""
    root, _ = _stored_records(spark, data_dir)
    return updates.current_records(state_table.read_state(spark, root))


def refresh_counts_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the updates into the stored records and bring the stored counts up to them."""
    root, counts_root = _stored_records(spark, data_dir)
    count_table.init(spark, counts_root, _counts_of(state_table.read_state(spark, root, through=0)))
    counted = count_table.batches(spark, counts_root)
    for batch_id in state_table.batches(spark, root):
        if batch_id not in counted:
            refresh_counts(spark, root, counts_root, batch_id)
    return count_table.read_counts(spark, counts_root, COUNT_KEYS)


def build_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every record with its validity, stored as the newest version of the history table."""
    root = workspace.stable_dir(spark, "tables/record_history", data_dir)
    newest = versioned.latest_version(spark, root)
    version = 0 if newest is None else newest + 1
    versioned.write_version(updates.record_history(*_tables(spark, data_dir)), root, version)
    return versioned.read_version(spark, root, version)


def keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records held each keyword at the start of every month that the updates span."""
    return updates.keyword_timeline(*_tables(spark, data_dir))


def stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates received after a newer scrape of the same record had been received."""
    return updates.stale_updates(files.read_table(spark, data_dir, "record_updates"))


def update_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC scrape day: distinct updates and approximate percentiles of the ingestion lag in hours.

    Copies of an update count once, at their earliest arrival.  The
    percentiles come from mergeable sketches, one per day and task.
    """
    d = updates.distinct_updates(files.read_table(spark, data_dir, "record_updates"))
    lag_hours = (F.unix_micros("ingested_at") - F.unix_micros("scraped_at")) / F.lit(3_600_000_000.0)
    rows = d.select(updates.utc_day(F.col("scraped_at")).alias("day"), lag_hours.alias("lag_hours"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.percentile_approx("lag_hours", [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.max("lag_hours").alias("max_hours"),
    ).select(
        "day", "updates",
        F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"),
        "max_hours",
    )


def rescrape_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored record with a winning re-scrape: which fields the re-scrape changed.

    Flags compare the stored row with the winning update, nulls equal to
    nulls; ``keywords_changed`` compares the normalised keyword text, so
    markup-only edits do not count.  Only updated ids are parsed, and the
    winners are broadcast when small so the records table is read in place.
    """
    records, batch = _tables(spark, data_dir)
    win = updates.winning_updates(batch).select(
        "id", *[F.col(c).alias(f"new_{c}") for c in updates.FIELDS], "deleted", "last_scraped_at"
    )
    both = join_small(records.select("id", *updates.FIELDS), win, "id", "inner")
    both = with_keyword_text(with_keyword_text(both, "descriptionRaw", "_old_kw"), "new_descriptionRaw", "_new_kw")

    def changed(a: str, b: str):
        return ~F.col(a).eqNullSafe(F.col(b))

    return both.select(
        "id",
        "deleted",
        F.col("last_scraped_at").alias("scraped_at"),
        changed("name", "new_name").alias("name_changed"),
        changed("classname", "new_classname").alias("class_changed"),
        changed("level", "new_level").alias("level_changed"),
        changed("descriptionRaw", "new_descriptionRaw").alias("html_changed"),
        changed("_old_kw", "_new_kw").alias("keywords_changed"),
    )
