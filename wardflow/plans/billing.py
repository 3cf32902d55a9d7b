"""Room prices, what stays cost, and when rooms are free: price lists that arrive as text, invoices at the rate of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import MICROS_PER_DAY, epoch_micros, whole_days
from wardflow.operators.intervals import as_of_join, merged_periods
from wardflow.operators.ordering import with_position
from wardflow.operators.runtime import materialize, scratch_folder
from wardflow.plans.changes import room_update_reasons
from wardflow.plans.reports import distinct_stays
from wardflow.schema import ROOM_TYPES, ROOMS
from wardflow.sources.store import TableStore
from wardflow.sources.tables import Tables

NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
#: A number that is zero, or so small that it rounds to zero whatever its digits.
ZERO = r"\A[+-]?([0.]+([eE].*)?|[0-9.]{1,99}[eE]-0*[1-9][0-9]{2,})\z"
DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def load_text_price_list(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Convert a room price list received as text, and say for each line why it is not accepted.

    Accepted lines are stored as ``price_list`` with declared types, the
    others as ``price_list_rejected`` with their original text.  Rates are
    rounded to cents, half away from zero.
    """
    lines = Tables(spark, source)["price_list_lines"]
    rate, day = (F.regexp_replace(c, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "") for c in ("daily_rate", "valid_from"))
    is_rate = rate.rlike(NUMBER)
    money = F.when(is_rate & rate.rlike(ZERO), F.lit(0).cast("decimal(10,2)")).when(is_rate, rate.try_cast("decimal(10,2)"))
    read = lines.withColumns({"rate": money, "day": F.when(day.rlike(DAY), day.try_cast("date"))})
    rules = {
        "chk_room_price": F.col("rate") < 0,
        "chk_room_type": ~F.col("room_type").isin(*ROOM_TYPES),
        "len_room_number": F.length("room_number") > ROOMS.lengths["room_number"],
        "len_room_type": F.length("room_type") > ROOMS.lengths["room_type"],
        "nn_daily_rate": F.col("daily_rate").isNull(),
        "nn_room_number": F.col("room_number").isNull(),
        "nn_room_type": F.col("room_type").isNull(),
        "overflow_daily_rate": is_rate & F.col("rate").isNull(),
        "type_daily_rate": ~is_rate,
        "type_valid_from": F.col("valid_from").isNotNull() & F.col("day").isNull(),
    }
    reasons = F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in sorted(rules.items()))))
    tx = TableStore(spark, target or scratch_folder(spark, "prices")).begin()
    checked = tx.write("price_list_checked", read.withColumn("reasons", reasons))
    typed = checked.select(
        "line_id", "room_number", "room_type", F.col("rate").alias("daily_rate"), F.col("day").alias("valid_from"),
        (F.size("reasons") == 0).alias("accepted"), "reasons",
    )
    tx.write("price_list", typed.filter("accepted").drop("accepted", "reasons"))
    tx.write("price_list_rejected", checked.filter(F.size("reasons") > 0).select(*lines.columns, "reasons"))
    tx.commit()
    return typed


def room_rates(rooms: DataFrame, updates: DataFrame) -> DataFrame:
    """What each room costs from when to when: ``room_id, rate, since, until`` in microseconds, numbered in this order by ``place``.

    The room's own rate holds until its first valid update (``since`` is
    null), the last update without end.
    """
    valid = updates.filter(F.size(room_update_reasons()) == 0)
    changed = valid.join(rooms.select("room_id", "room_number"), "room_number").select(
        "room_id", F.col("daily_rate").alias("rate"), epoch_micros("received_at").alias("since"), "change_id"
    )
    own = rooms.select("room_id", F.col("daily_rate").alias("rate"), F.lit(None).cast("long").alias("since"), F.lit(None).cast("long").alias("change_id"))
    placed = with_position(own.unionByName(changed), [F.col(c).asc() for c in ("room_id", "since", "change_id")], "place")
    following = placed.select((F.col("place") - 1).alias("place"), F.col("room_id").alias("_room"), F.col("since").alias("until"))
    held = placed.join(following, "place", "left").withColumn("until", F.when(F.col("_room") == F.col("room_id"), F.col("until")))
    return held.select("room_id", "rate", "since", "until", "place")


def stay_invoices(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Invoice each discharged stay by whole 24-hour periods, each at the room's rate when it began.

    The rates at a stay's first and last period are looked up, and with them
    all rates between, so a stay meets only rates that it is charged.  How many
    periods begin while a rate holds is computed, not counted.
    """
    t = Tables(spark, source)
    rates = materialize(room_rates(t["rooms"], t["room_updates"]))
    stays = distinct_stays(t["admissions"]).filter("discharge_date >= admission_date").select(
        "admission_id", "patient_id", "room_id", whole_days("admission_date", "discharge_date").alias("days"), epoch_micros("admission_date").alias("start")
    )
    last = F.col("start") + F.greatest(F.col("days") - 1, F.lit(0)) * MICROS_PER_DAY
    asked = stays.withColumn("moment", F.explode(F.array_distinct(F.array("start", last))))
    met = as_of_join(asked, rates.select("room_id", "since", "place"), "room_id", "moment", "since", ["place"]).filter("place IS NOT NULL")
    spans = met.groupBy(*stays.columns).agg(F.sequence(F.min("place"), F.max("place")).alias("places"))

    def begun_before(moment: str):
        """How many periods begin before ``moment``; null if that is."""
        passed = F.col(moment) - F.col("start")
        whole = ((passed + F.pmod(-passed, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("long")
        return F.when(whole.isNotNull(), F.least(F.greatest(whole, F.lit(0)), F.col("days")))

    held = F.coalesce(begun_before("until"), F.col("days")) - F.coalesce(begun_before("since"), F.lit(0))
    parts = spans.withColumn("place", F.explode("places")).join(rates.drop("room_id"), "place").withColumn("amount", F.col("rate") * held.cast("decimal(9,0)"))
    invoices = parts.groupBy("admission_id", "patient_id", "room_id", "days").agg(F.sum("amount").cast("decimal(20,2)").alias("amount"))
    tx = TableStore(spark, target or scratch_folder(spark, "invoices")).begin()
    written = tx.write("stay_invoices", invoices)
    tx.commit()
    return written


def ordered_room_availability(spark: SparkSession, source) -> DataFrame:
    """Whether each ordered room is free when it is ordered, and from when on it is.

    Stays that overlap or follow each other without a gap make one occupied
    period, and each order looks up the last one that began by then.
    ``free_from`` is null for a room that never becomes free, and all is null for unknown room numbers.
    """
    t = Tables(spark, source)
    rooms = t["rooms"].groupBy("room_number").agg(F.min("room_id").alias("room_id"))
    orders = t["admission_orders"].select("order_id", "room_number", "ordered_at").join(rooms, "room_number", "left")
    occupied = merged_periods(distinct_stays(t["admissions"]), "room_id", "admission_date", "discharge_date")
    met = as_of_join(orders, occupied, "room_id", "ordered_at", "admission_date")
    taken = F.col("admission_date").isNotNull() & F.coalesce(F.col("discharge_date") > F.col("ordered_at"), F.lit(True))
    known = F.col("room_id").isNotNull()
    return met.select(
        "order_id", "room_id", F.when(known, ~taken).alias("is_free"), F.when(known, F.when(taken, F.col("discharge_date")).otherwise(F.col("ordered_at"))).alias("free_from")
    )
