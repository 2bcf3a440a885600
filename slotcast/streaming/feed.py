"""Streaming jobs that consume the live feed of new and corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.functions.attributes import area_prefixes
from slotcast.functions.clock import slot_end_seconds, with_time_columns
from slotcast.functions.validity import OK, reading_status
from slotcast.operators.corrections import newest
from slotcast.sources.batches import BatchTable, KeyedTable
from slotcast.sources.indexed import IndexedTable
from slotcast.streaming.archive import archiving
from slotcast.streaming.job import (
    StreamJob,
    write_to_noop_sink,
    deduplicate_stream,
    commit_batch,
)


class FeedIngest(StreamJob):
    """Deduplicate messages and route them to `accepted` or, with an error status, to `quarantine`.

    Accepted messages also get a ``slot`` and ``delay_seconds``, the time between the end of that
    slot and when the message was sent.
    """

    @property
    def accepted(self) -> BatchTable:
        return BatchTable(self.folder / "accepted")

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(self.folder / "quarantine")

    def plan(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(feed, ["message_id"]).withColumn(
            "status", reading_status()
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        is_valid = F.col("status") == OK
        slot_end = slot_end_seconds(F.col("day_no"), F.col("slot"))
        delay = F.try_subtract(F.unix_seconds("sent_at"), slot_end)
        valid_df = with_time_columns(batch.filter(is_valid)).withColumn(
            "delay_seconds", delay
        )
        outputs = {self.accepted: valid_df, self.quarantine: batch.filter(~is_valid)}
        batch.persist()
        try:
            if all(table.has(batch_no) for table in outputs):
                write_to_noop_sink(batch)
            for table, df in outputs.items():
                table.append(df, batch_no)
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        messages_df = union_all([self.accepted.read(), self.quarantine.read()])
        return messages_df.select(
            "message_id", "row_id", "status", "slot", "delay_seconds"
        )


class ArchivingFeedIngest(FeedIngest):
    """A `FeedIngest` for unbounded feeds, whose checkpoint does not grow.

    Seen ids are kept in an indexed table instead of Spark's state store, and each batch reads only
    the files that may contain its ids. This is cheap when ids increase over time; otherwise each
    batch scans most of that single-column table.
    """

    @property
    def seen(self) -> IndexedTable:
        return IndexedTable(self.folder / "seen", "message_id", "message_id bigint")

    def plan(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("status", reading_status())

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with archiving(batch, self.seen) as message_ids:
            messages_df = batch.dropDuplicates(["message_id"]).join(
                message_ids.new, "message_id"
            )
            super().write_batch(messages_df, batch_no)


class DistrictHourly(StreamJob):
    """Maintain demand count, mean and maximum per district (q4), day and hour, with corrections.

    The state store holds each reading's latest message and every group it has belonged to, so a
    correction can retract the reading from its old group without a lookup. A maximum cannot be
    retracted, so affected groups are re-aggregated, reading only their day partitions.
    """

    output_mode = "update"
    GROUP = ["q4", "day_no", "hour"]

    @property
    def _members(self) -> KeyedTable:
        """One row per reading and group it has belonged to; demand is null in former groups."""
        return KeyedTable(
            self.folder / "members", ["row_id", *self.GROUP], partition_by=["day_no"]
        )

    @property
    def _hours(self) -> KeyedTable:
        return KeyedTable(self.folder / "hours", self.GROUP)

    def plan(self, feed: DataFrame) -> DataFrame:
        valid_df = with_time_columns(feed.filter(reading_status() == OK))
        districts_df = valid_df.withColumn("q4", F.expr(area_prefixes()["q4"]))
        by_reading = districts_df.withColumn("place", F.struct(*self.GROUP)).groupBy(
            "row_id"
        )
        readings_df = by_reading.agg(
            newest("place", "demand"), F.collect_set("place").alias("places")
        )
        members_df = readings_df.select(
            "row_id", "newest", F.explode("places").alias("place")
        )
        demand_expr = "if(place = newest.place, newest.demand, NULL) AS demand"
        return members_df.selectExpr("row_id", "place.*", demand_expr)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        # Sort the files so that Parquet can skip hours that a later batch does not affect.
        changes_df = commit_batch(
            batch.sortWithinPartitions("day_no", "hour"), batch_no, self._members
        )
        members_df = (
            self._members_beside(changes_df, batch_no) if batch_no else changes_df
        )
        hourly_df = members_df.groupBy(*self.GROUP).agg(
            F.count("demand").alias("n_readings"),
            F.avg("demand").alias("demand_mean"),
            F.max("demand").alias("demand_max"),
        )
        self._hours.upsert(hourly_df, batch_no)

    def result(self) -> DataFrame:
        # Groups emptied by corrections remain in the table with a count of 0.
        return self._hours.read().filter("n_readings > 0")

    def _members_beside(self, changes_df: DataFrame, batch_no: int) -> DataFrame:
        """Return all members of the groups affected by ``changes_df``."""
        days, hours = changes_df.agg(
            F.collect_set("day_no"), F.collect_set("hour")
        ).first()
        time_filter = F.col("day_no").isin(days) & F.col("hour").isin(hours)
        candidates_df = self._members.read(through=batch_no).filter(time_filter)
        return candidates_df.join(
            changes_df.select(*self.GROUP).distinct(), self.GROUP, "left_semi"
        )
