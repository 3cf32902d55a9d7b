"""Structured Streaming jobs over the appointment feeds.

Feeds are folders of Parquet files that grow as batches arrive (any source
Spark can stream from works the same way).  Every job keeps its progress and
state in a checkpoint folder, so it can be stopped at any moment and started
again: the next start resumes after the last committed micro-batch.  Its
results are tables of a ``TableStore``.  A micro-batch changes them in one
commit that also holds its number, so one that is replayed after a stop finds
its number and changes nothing.

Changes to a large table are collected first and folded into it every
``FOLD_EVERY`` micro-batches and at the end of a run, again in one commit.  From then on
a plain read of the table shows them.

The counts keep the ids of the appointments they have seen, so a row that
arrives again is known however late it comes; keep that state in RocksDB, as
the recommended session does.  The quarantine finds these ids in its own tables.
The latest change and the first cancellation per appointment need no state:
they are a maximum and a minimum.

``available_now=True`` processes everything present and stops (a scheduled
run); otherwise the queries keep running and are returned to the caller.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions import local_ts, month_start
from wardflow.operators.quality import REASONS, union_all
from wardflow.operators.runtime import default_parallelism, materialize
from wardflow.plans.workflows import first_reason, merge_latest_status, with_latest_status
from wardflow.schema import APPOINTMENT_STATUSES, APPOINTMENT_UPDATES_SCHEMA, APPOINTMENTS, CANCELLED, schema_of
from wardflow.sources.store import TableStore, Transaction


PROGRESS = "_progress"
QUARANTINE = "appointments_quarantine"

#: Changes of so many micro-batches are folded into a table together.
FOLD_EVERY = 20

CHANGES = "appointment_id long, w struct<changed_at: timestamp_ntz, recorded_at: timestamp_ntz, status: string>"
FIRSTS = "appointment_id long, first_cancelled_at timestamp_ntz"
VERDICTS = "appointment_id long, version long, patient_id long, doctor_id long, alert_at timestamp_ntz, missed boolean"


def read_feed(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``folder`` (subfolders included)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class StreamTarget:
    """The tables that one stream keeps under ``root``."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: str, fold: Callable[[TableStore], None] | None = None):
        self.spark, self.store, self.checkpoint, self.fold = spark, TableStore(spark, root), checkpoint, fold
        self.stream: str | None = None

    def _last(self) -> int:
        """The last micro-batch of this stream in the store; -1 for a stream that starts anew with another checkpoint."""
        if self.stream is None:
            self.stream = self.spark.read.text(f"{self.checkpoint}/metadata").first()[0]
        done = self.store.read(PROGRESS).filter(F.col("stream") == self.stream).first() if self.store.has(PROGRESS) else None
        return done.batch_id if done else -1

    def commit(self, batch_id: int, appended: dict[str, DataFrame], replaced: dict[str, DataFrame] | None = None) -> None:
        """Change the tables by one micro-batch, unless they hold it already."""
        if batch_id <= self._last():
            for df in (*appended.values(), *(replaced or {}).values()):
                df.write.format("noop").mode("append").save()  # the stream's own state has to go on
            return
        tx = self.store.begin()
        for name, df in appended.items():
            tx.write(name, df, append=True)
            tx.join_parts(name, FOLD_EVERY)
        for name, df in (replaced or {}).items():
            tx.write(name, df)
        tx.write(PROGRESS, self.spark.createDataFrame([(self.stream, batch_id)], "stream string, batch_id long"))
        tx.commit()
        if self.fold and batch_id % FOLD_EVERY == FOLD_EVERY - 1:
            self.fold(self.store)

    def start(self, stream_writer, available_now: bool) -> StreamingQuery:
        w = stream_writer.option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        q = w.start()
        if available_now:
            q.awaitTermination()
            if self.fold:
                self.fold(self.store)
        return q


def _fold(store: TableStore, table: str, recent: str, schema: str, best: Callable[[DataFrame], DataFrame], then=None) -> None:
    """Make ``table`` the ``best`` rows of itself and ``recent``, and empty that, in one commit; ``then`` may add tables.

    Without recent rows an existing table stays as it is.
    """
    if store.has(table) and (not store.has(recent) or store.read(recent, schema).isEmpty()):
        return
    rows = [store.read(name, schema) for name in (table, recent) if store.has(name)]
    tx = store.begin()
    folded = tx.write(table, best(union_all(rows or [store.spark.createDataFrame([], schema)])))
    if then:
        then(tx, folded)
    tx.write(recent, store.spark.createDataFrame([], schema))
    tx.commit()


def _known_ids(appointments: DataFrame) -> DataFrame:
    return appointments.select("appointment_id").distinct().withColumn("_known", F.lit(True))


def _change_reason() -> Column:
    return first_reason(
        ("chk_app_status", ~F.coalesce(F.col("status").isin(*APPOINTMENT_STATUSES), F.lit(False))),
        ("fk_app_appointment", F.col("_known").isNull()),
    )


def stream_status_updates(
    spark: SparkSession,
    feed: str,
    appointments: DataFrame,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Apply the status change feed as it arrives, keeping each appointment's latest valid change.

    Each micro-batch adds, for every appointment it touches, its best valid
    change (greatest changed_at, then recorded_at, then status), and
    quarantines invalid and orphan changes.  Because the winner is a maximum,
    a late change never replaces a newer one, and no streaming
    state has to grow with the number of appointments.  ``stored_appointments``
    reads the resulting table.
    """
    changes = read_feed(spark, feed, APPOINTMENT_UPDATES_SCHEMA, max_files_per_trigger)
    checked = changes.join(_known_ids(appointments), "appointment_id", "left").withColumn("reason", _change_reason())

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("appointment_id").agg(F.max("w").alias("w"))

    def fold(store: TableStore) -> None:
        def apply(tx: Transaction, winners: DataFrame) -> None:
            if not store.has(APPOINTMENTS.name):
                tx.write(APPOINTMENTS.name, merge_latest_status(appointments, winners))
                return
            # Stored rows show all changes folded in before, so only the winners that are new matter.
            before = store.read("latest_changes", CHANGES).withColumnRenamed("w", "_before")
            recent = winners.join(store.read("recent_changes", CHANGES).select("appointment_id").distinct(), "appointment_id", "left_semi")
            newer = materialize(recent.join(before, "appointment_id", "left").filter("NOT w <=> _before").drop("_before"))
            stored = store.read(APPOINTMENTS.name, APPOINTMENTS.schema)
            added = materialize(appointments.select("appointment_id").join(stored.select("appointment_id"), "appointment_id", "left_anti").distinct())
            if not added.isEmpty():
                stored = stored.unionByName(appointments.join(added, "appointment_id", "left_semi").distinct())
            elif newer.isEmpty():
                return
            tx.write(APPOINTMENTS.name, with_latest_status(stored, newer))

        _fold(store, "latest_changes", "recent_changes", CHANGES, latest, apply)

    target = StreamTarget(spark, f"{out_root}/updates", f"{checkpoint_root}/updates", fold)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            winners = latest(df.filter(F.col("reason").isNull()).select("appointment_id", F.struct("changed_at", "recorded_at", "status").alias("w")))
            target.commit(batch_id, {"recent_changes": winners, "quarantine": df.filter(F.col("reason").isNotNull()).drop("_known")})
        finally:
            df.unpersist()

    return target.start(checked.writeStream.outputMode("append").foreachBatch(write), available_now)


def stored_appointments(spark: SparkSession, out_root: str) -> DataFrame:
    """The appointments table with every status change folded in so far."""
    return TableStore(spark, f"{out_root}/updates").read(APPOINTMENTS.name, APPOINTMENTS.schema)


def stream_cancellation_audit(
    spark: SparkSession,
    feed: str,
    appointments: DataFrame,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Record, per known appointment, the earliest changed_at of a change to 'Cancelada'.

    Each micro-batch adds the earliest cancellation per appointment it
    saw; the audit table is their minimum, so a cancellation arriving after
    later changes still moves the date back, later changes to other statuses
    never remove a record, and no state grows with the number of appointments.
    """
    changes = read_feed(spark, feed, APPOINTMENT_UPDATES_SCHEMA, max_files_per_trigger)
    cancelled = changes.filter(F.col("status") == CANCELLED).join(
        appointments.select("appointment_id").distinct(), "appointment_id", "left_semi"
    )

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("appointment_id").agg(F.min("first_cancelled_at").alias("first_cancelled_at"))

    def fold(store: TableStore) -> None:
        _fold(store, "first_cancelled", "recent_first_cancelled", FIRSTS, earliest)

    target = StreamTarget(spark, f"{out_root}/cancellations", f"{checkpoint_root}/first_cancelled", fold)

    def write(df: DataFrame, batch_id: int) -> None:
        target.commit(batch_id, {"recent_first_cancelled": earliest(df.withColumnRenamed("changed_at", "first_cancelled_at"))})

    return target.start(cancelled.writeStream.outputMode("append").foreachBatch(write), available_now)


def cancellation_audit_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The audit table: earliest cancellation per appointment so far."""
    return TableStore(spark, f"{out_root}/cancellations").read("first_cancelled", FIRSTS)


def stream_monthly_appointment_counts(
    spark: SparkSession,
    feed: str,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep appointment counts per month of date_time and status as appointments stream in.

    Each appointment counts once however often and however late its row
    arrives: the ids seen stay in the stream's state, which RocksDB keeps on
    disk.  Rows count in the month they are scheduled.  Each micro-batch replaces the small
    table of counts.
    """
    rows = read_feed(spark, feed, APPOINTMENTS.schema, max_files_per_trigger)
    distinct_rows = rows.dropDuplicates(["appointment_id"])
    counts = distinct_rows.groupBy(month_start("date_time").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("appointments")
    )
    target = StreamTarget(spark, f"{out_root}/monthly_counts", f"{checkpoint_root}/monthly_counts")
    writer = counts.writeStream.outputMode("complete").foreachBatch(lambda df, batch_id: target.commit(batch_id, {}, {"monthly_counts": df}))
    return target.start(writer, available_now)


def monthly_counts_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts over all appointments so far."""
    return TableStore(spark, f"{out_root}/monthly_counts").read("monthly_counts", "month date, status string, appointments long")


def stream_quarantine_appointments(
    spark: SparkSession,
    feed: str,
    patients: DataFrame,
    doctors: DataFrame,
    out_root: str,
    checkpoint_root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Validate appointments as they arrive; write accepted rows and quarantine the rest with reasons.

    Reasons: nn_date_time, chk_app_status, fk_app_patient, fk_app_doctor.
    Patients and doctors are fixed lookups.  An appointment whose row arrives
    again is handled once, however late: each micro-batch leaves out the ids that
    the two tables hold already, in one join instead of a state kept row by row.
    """
    rows = read_feed(spark, feed, APPOINTMENTS.schema, max_files_per_trigger)
    pats = patients.select("patient_id").distinct().withColumn("_pat", F.lit(True))
    docs = doctors.select("doctor_id").distinct().withColumn("_doc", F.lit(True))
    rules = [
        ("chk_app_status", F.col("status").isNotNull() & ~F.col("status").isin(*APPOINTMENT_STATUSES)),
        ("fk_app_doctor", F.col("doctor_id").isNotNull() & F.col("_doc").isNull()),
        ("fk_app_patient", F.col("patient_id").isNotNull() & F.col("_pat").isNull()),
        ("nn_date_time", F.col("date_time").isNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))

    target = StreamTarget(spark, f"{out_root}/appointments", f"{checkpoint_root}/quarantine")

    def write(df: DataFrame, batch_id: int) -> None:
        handled = [target.store.read(n).select(F.col("appointment_id").alias("_handled")) for n in (APPOINTMENTS.name, QUARANTINE) if target.store.has(n)]
        if handled:
            df = df.join(union_all(handled), F.col("appointment_id").eqNullSafe(F.col("_handled")), "left_anti")
        df = df.repartition(default_parallelism(spark), "appointment_id").dropDuplicates(["appointment_id"])
        checked = df.join(pats, "patient_id", "left").join(docs, "doctor_id", "left")
        decided = checked.select(*APPOINTMENTS.columns, F.array_sort(reasons).alias(REASONS)).persist()
        try:
            accepted = F.size(REASONS) == 0
            target.commit(batch_id, {APPOINTMENTS.name: decided.filter(accepted).select(*APPOINTMENTS.columns), QUARANTINE: decided.filter(~accepted)})
        finally:
            decided.unpersist()

    return target.start(rows.writeStream.outputMode("append").foreachBatch(write), available_now)


def quarantine_decisions(spark: SparkSession, out_root: str) -> DataFrame:
    """Every row handled so far: appointment_id, accepted, reasons."""
    store = TableStore(spark, f"{out_root}/appointments")
    accepted = store.read(APPOINTMENTS.name).select("appointment_id", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias(REASONS))
    rejected = store.read(QUARANTINE).select("appointment_id", F.lit(False).alias("accepted"), REASONS)
    return accepted.unionByName(rejected)


def stream_missed_visits(
    spark: SparkSession,
    feeds: dict[str, str],
    out_root: str,
    checkpoint_root: str,
    as_of: dt.datetime,
    grace: dt.timedelta = dt.timedelta(hours=24),
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert to appointments that are neither closed nor have an attendance record when ``grace`` has passed.

    ``feeds`` names the folders of ``appointments``, ``appointment_updates``
    and ``attendance_records``.  What is known of an appointment stays in the
    stream's state, whichever feed it came from first: its row, its valid
    status changes and its first attendance record.  Whenever one of them
    arrives the appointment is judged anew by what was recorded in time, so a
    record that is read late withdraws the alert.  ``missed_visits`` reads the alerts.
    """
    rows, changes, attended = (
        read_feed(spark, feeds[name], schema_of(name), max_files_per_trigger) for name in ("appointments", "appointment_updates", "attendance_records")
    )
    events = (
        rows.select("appointment_id", F.struct("date_time", "status", "patient_id", "doctor_id").alias("row"))
        .unionByName(
            changes.filter(F.col("status").isin(*APPOINTMENT_STATUSES)).select("appointment_id", F.struct("changed_at", "recorded_at", "status").alias("change")),
            allowMissingColumns=True,
        )
        .unionByName(attended.filter("attended IS NOT NULL").select("appointment_id", F.col("recorded_at").alias("attended_at")), allowMissingColumns=True)
    )
    known = events.groupBy("appointment_id").agg(
        F.max("row").alias("row"), F.collect_set("change").alias("changes"), F.min("attended_at").alias("attended_at")
    )
    alert_at = F.col("row.date_time") + F.lit(grace)
    latest = F.array_max(F.filter("changes", lambda c: c.recorded_at <= F.col("alert_at")))
    status = F.coalesce(latest.status, F.col("row.status"), F.lit(""))
    judged = known.filter("row IS NOT NULL").withColumn("alert_at", alert_at).filter(F.col("alert_at") <= local_ts(as_of)).select(
        "appointment_id",
        "row.patient_id",
        "row.doctor_id",
        "alert_at",
        (~status.isin("Completada", CANCELLED) & F.coalesce(F.col("attended_at") > F.col("alert_at"), F.lit(True))).alias("missed"),
    )

    def last_verdicts(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("appointment_id").agg(F.max(F.struct("version", "patient_id", "doctor_id", "alert_at", "missed")).alias("v"))
        return last.select("appointment_id", "v.*").filter("missed")

    def fold(store: TableStore) -> None:
        _fold(store, "missed_visits", "recent_verdicts", VERDICTS, last_verdicts)

    target = StreamTarget(spark, f"{out_root}/missed_visits", f"{checkpoint_root}/missed_visits", fold)

    def write(df: DataFrame, batch_id: int) -> None:
        target.commit(batch_id, {"recent_verdicts": df.withColumn("version", F.lit(target.store.current_version() + 1).cast("long"))})

    return target.start(judged.writeStream.outputMode("update").foreachBatch(write), available_now)


def missed_visits(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts that stand: one row per missed appointment."""
    return TableStore(spark, f"{out_root}/missed_visits").read("missed_visits", VERDICTS).drop("version", "missed")
