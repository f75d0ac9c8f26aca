"""Merge re-scraped records into a stored records table.

The stored state holds one row per id ever seen: the record's fields, the
scrape time of the update that produced them (null for rows never updated),
and a ``deleted`` flag.  Deleted ids stay as tombstones, so an older update
that arrives after a deletion cannot bring the record back; readers drop them.

Merging is a pure function of (state, updates): per id the row with the latest
scrape wins, and a tie between equal rows changes nothing.  Applying the same
updates twice, or splitting them into batches applied in any order, gives the
same state.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runestat.operators.joins import fits_broadcast, join_small
from runestat.operators.keywords import extract_record_keywords
from runestat.workspace import checkpointed

FIELDS = ["name", "classname", "level", "descriptionRaw"]
STATE_COLUMNS = ["id", *FIELDS, "last_scraped_at", "deleted"]

# Microseconds in 48 hours: an update received later than this after its scrape is late.
LATE_AFTER_MICROS = 48 * 3600 * 1_000_000


def initial_state(records: DataFrame) -> DataFrame:
    """State rows for a records table that has never been updated."""
    return records.select(
        "id", *FIELDS, F.lit(None).cast("timestamp").alias("last_scraped_at"), F.lit(False).alias("deleted")
    )


def winning_updates(updates: DataFrame) -> DataFrame:
    """Per id, the update with the greatest ``scraped_at``, in state layout.

    Equal (id, scraped_at) rows are copies, so which one is kept does not
    matter.  ``max_by`` aggregates partially inside each task before the
    shuffle, so an id with many updates sends one row per task.
    """
    payload = F.struct(*[F.col(c) for c in FIELDS], F.col("deleted"))
    best = updates.groupBy("id").agg(
        F.max_by(payload, F.col("scraped_at")).alias("u"), F.max("scraped_at").alias("last_scraped_at")
    )
    return best.select("id", *[F.col(f"u.{c}").alias(c) for c in FIELDS], "last_scraped_at", F.col("u.deleted").alias("deleted"))


def _newer(update_ts: Column, state_ts: Column) -> Column:
    return update_ts.isNotNull() & (state_ts.isNull() | (update_ts > state_ts))


def latest_states(rows: DataFrame) -> DataFrame:
    """Per id, the state row with the latest ``last_scraped_at`` among rows in state layout."""
    payload = F.struct(*[F.col(c) for c in FIELDS], F.col("deleted"))
    best = rows.groupBy("id").agg(
        F.max_by(payload, F.col("last_scraped_at")).alias("u"), F.max("last_scraped_at").alias("last_scraped_at")
    )
    return best.select("id", *[F.col(f"u.{c}").alias(c) for c in FIELDS], "last_scraped_at", F.col("u.deleted").alias("deleted"))


def merge_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """New state after applying ``updates`` (raw update rows) to ``state``."""
    return merge_winners(state, winning_updates(updates))


def merge_winners(state: DataFrame, winners: DataFrame) -> DataFrame:
    """New state after applying winning update rows (state layout, one per id).

    Only the winners travel: when they fit the broadcast bound they are
    broadcast, and the large state is read in place without a shuffle;
    otherwise both sides are joined by a shuffle on id.
    """
    # Checkpointed: the join, the new-id search and the size check all read the winners.
    win = checkpointed(winners.select(*STATE_COLUMNS))
    small = fits_broadcast(win)
    w = F.broadcast(win) if small else win
    u = w.select("id", *[F.col(c).alias(f"_u_{c}") for c in STATE_COLUMNS if c != "id"])
    joined = state.join(u, "id", "left")
    take = _newer(F.col("_u_last_scraped_at"), F.col("last_scraped_at"))
    existing = joined.select(
        "id", *[F.when(take, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS if c != "id"]
    )
    ids = state.select("id")
    if small:
        # Ids already stored, found without moving the state: at most as many as the winners.
        present = ids.join(F.broadcast(win.select("id")), "id", "left_semi")
        new_ids = win.join(F.broadcast(present), "id", "left_anti")
    else:
        new_ids = win.join(ids, "id", "left_anti")
    return existing.unionByName(new_ids.select(*STATE_COLUMNS))


def current_records(state: DataFrame) -> DataFrame:
    """The visible records table: tombstones dropped."""
    return state.where(~F.col("deleted")).select("id", *FIELDS, "last_scraped_at")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per (id, scraped_at), taken at its earliest ``ingested_at``."""
    return updates.groupBy("id", "scraped_at").agg(
        F.min("ingested_at").alias("ingested_at"), F.max("deleted").alias("deleted")
    )


def in_time_ranges(rows: DataFrame, micros: str, buckets: int | None = None) -> DataFrame:
    """``rows``, checkpointed, with the number ``_b`` of the range that their time falls in.

    The times are cut at their quantiles, so every range holds a similar share of all rows.
    """
    d = checkpointed(rows)
    n_buckets = buckets or max(1, 4 * int(d.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    cuts = sorted(set(d.approxQuantile(micros, [i / n_buckets for i in range(1, n_buckets)], 0.001))) if n_buckets > 1 else []
    if not cuts:
        return d.withColumn("_b", F.lit(0))
    splits = [float("-inf"), *[float(c) for c in cuts], float("inf")]
    timed = d.withColumn("_at", F.col(micros).cast("double"))
    return Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(timed).withColumn("_b", F.col("_range").cast("int")).drop("_at", "_range")


def stale_updates(updates: DataFrame, buckets: int | None = None) -> DataFrame:
    """Updates that arrived after a newer scrape of the same id had arrived.

    ``newer_scraped_at`` is the latest scrape among the updates of that id
    received strictly earlier (at least one microsecond before).

    This is a running maximum per id in arrival order.  A window per id would
    put all updates of an id in one task, so one id with a large share of all
    updates would stall the job.  Instead the arrival times are cut at global
    quantiles into ``buckets`` ranges, and the running maximum is taken in two
    levels: within each (id, range), and across the per-range maxima of the
    id, which are at most ``buckets`` rows per id.
    """
    d = in_time_ranges(distinct_updates(updates).withColumn("_in", F.unix_micros("ingested_at")), "_in", buckets)
    # Level 1: the latest scrape received in each earlier range of the same id.
    per_range = d.groupBy("id", "_b").agg(F.max("scraped_at").alias("_range_max"))
    before_range = Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("id", "_b", F.max("_range_max").over(before_range).alias("_carried"))
    # Level 2: the latest scrape received earlier within the same range.
    earlier = Window.partitionBy("id", "_b").orderBy("_in").rangeBetween(Window.unboundedPreceding, -1)
    within = d.withColumn("_within", F.max("scraped_at").over(earlier))
    joined = within.join(carried, ["id", "_b"], "left")
    newer = F.greatest(F.col("_within"), F.col("_carried"))
    return (
        joined.withColumn("newer_scraped_at", newer)
        .where(F.col("newer_scraped_at") > F.col("scraped_at"))
        .select("id", "scraped_at", "ingested_at", "newer_scraped_at")
    )


def record_history(records: DataFrame, updates: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every version of every record with the interval [valid_from, valid_to) it was current in.

    A record's versions are its stored row, valid from the beginning (null), and
    its updates by scrape time; copies of an update count once, and a deletion
    only ends the version before it.  ``valid_to`` is null for the current version.

    A version ends where the next one starts.  Within a range of scrape times
    that is the next row of the record; the last one there ends with the
    record's first scrape in a later range.  So no task holds all updates of a
    record, however many it has.
    """
    timed = updates.select("id", *FIELDS, "scraped_at", "deleted").withColumn("_at", F.unix_micros("scraped_at"))
    ranged = in_time_ranges(timed, "_at", buckets)
    starts = ranged.groupBy("id", "_b").agg(F.min("scraped_at").alias("_start"))
    later = F.lead("_start").over(Window.partitionBy("id").orderBy("_b"))
    following = F.lead("scraped_at").over(Window.partitionBy("id", "_b").orderBy("scraped_at"))
    versions = (
        ranged.withColumn("_next", following)
        # Of copies, the last one has another time after it.
        .where(F.col("_next").isNull() | (F.col("_next") > F.col("scraped_at")))
        .join(starts.select("id", "_b", later.alias("_later")), ["id", "_b"])
        .where(~F.col("deleted"))
        .select("id", *FIELDS, F.col("scraped_at").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"))
    )
    first = starts.groupBy("id").agg(F.min("_start").alias("valid_to"))
    stored = join_small(records.select("id", *FIELDS), first, "id", "left")
    return stored.select("id", *FIELDS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to").unionByName(versions)


def records_as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The records as they were at ``instant``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= instant)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > instant))).select("id", *FIELDS)


def _month(ts: Column) -> Column:
    """Number of the first calendar month (UTC) that begins at ``ts`` or later."""
    day = utc_day(F.timestamp_micros(F.unix_micros(ts) - 1))
    return F.year(day) * 12 + F.month(day)


def keyword_timeline(records: DataFrame, updates: DataFrame) -> DataFrame:
    """(as_of, keyword, records, share_pct) at the start of each month that the updates span.

    ``records`` counts the accepted records then valid that hold the keyword.
    Every version adds one to its keywords in the month it begins to count and
    takes one off in the month it no longer does, and running sums give the
    counts, so a version costs two rows per keyword, however long it is valid.
    """
    span = updates.agg(_month(F.min("scraped_at") + F.expr("INTERVAL 1 MICROSECOND")), _month(F.max("scraped_at") + F.expr("INTERVAL 1 MICROSECOND"))).first()
    first, last = (0, -1) if span[0] is None else span
    begin = F.greatest(F.lit(first), F.coalesce(_month(F.col("valid_from")), F.lit(first)))
    end = F.least(F.lit(last + 1), F.coalesce(_month(F.col("valid_to")), F.lit(last + 1)))
    versions = record_history(records, updates).withColumns({"begin": begin, "end": end}).where("begin < end")
    held = extract_record_keywords(versions, keep=["begin", "end"])
    # A null among the keywords counts the records themselves.
    each = held.select("begin", "end", F.explode(F.array_prepend(F.array_distinct("keywords"), F.lit(None).cast("string"))).alias("keyword"))
    steps = each.select("keyword", F.posexplode(F.array("begin", "end")).alias("ends", "month"))
    changes = steps.groupBy("keyword", "month").agg(F.sum(1 - 2 * F.col("ends")).alias("n"))
    order = Window.partitionBy("keyword").orderBy("month")
    counts = changes.select("keyword", "month", F.sum("n").over(order).alias("records"), F.lead("month").over(order).alias("until"))
    counts = checkpointed(counts.where("records > 0").select("keyword", "records", F.explode(F.sequence("month", F.col("until") - 1)).alias("month")))
    total = counts.where("keyword IS NULL").select("month", F.col("records").alias("total"))
    found = join_small(counts.where("keyword IS NOT NULL"), total, "month", "inner")
    as_of = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return found.select(as_of.alias("as_of"), "keyword", "records", (F.col("records") * 100.0 / F.col("total")).alias("share_pct"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def activity_rows(updates: DataFrame) -> DataFrame:
    """Distinct updates with their UTC day and a lateness flag."""
    d = distinct_updates(updates)
    late = (F.unix_micros("ingested_at") - F.unix_micros("scraped_at")) > F.lit(LATE_AFTER_MICROS)
    return d.select("id", "scraped_at", utc_day(F.col("scraped_at")).alias("day"), "deleted", late.alias("late"))


def daily_activity(rows: DataFrame) -> DataFrame:
    """Per day: updates, distinct records, deletions and late arrivals, from distinct update rows."""
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_distinct("id").alias("records"),
        F.count_if("deleted").alias("deletions"),
        F.count_if("late").alias("late"),
    )
