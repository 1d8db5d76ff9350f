"""Conformed readings: one trusted row per meter and time, and what follows from them.

Raw readings hold re-sent copies, superseded re-reads, padded or lower-case meter codes
and several spellings of a region.  ``judge_readings`` decides on every row once; the
rows that stay and those that go are then written together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.measures import agg_count
from meterlake.functions.values import clamp, is_number, nan_to_null
from meterlake.operators.meters import reading_dedup
from meterlake.operators.quality import normalize_region_text
from meterlake.plans.lake import written_back
from meterlake.schema import DOUBLE_COLUMNS, LANDED_COLUMNS, POWER_FACTOR_BOUNDS, VOLTAGE_BOUNDS

KWH = "power_consumption"
WHITE_SPACE = " \t\n\x0b\f\r"
KEPT, REMOVED = "kept", "removed"
#: A reading with this share of all rows came very often.
OFTEN = 0.001


def uniform_meter() -> Column:
    """The meter code without surrounding white space, in upper case."""
    return F.upper(F.btrim(F.col("meter_id"), F.lit(WHITE_SPACE)))


def is_usable() -> Column:
    """A reading of a known meter and time with a consumption, zero and negative included."""
    return F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull() & is_number(KWH)


def home_regions(readings: DataFrame) -> DataFrame:
    """The home region of every meter (``meter``, ``home``): the most frequent normal form of its usable rows.

    It is written as most rows of all meters spell it; ties go to the smallest text.
    Rows are counted per meter and spelling first, so a busy meter is a few rows; the
    readings are read once, and all else follows from the counts.
    """
    # Rows that are not usable have no say in a meter's home, but in how its region is written.
    meter = F.when(is_usable(), uniform_meter()).alias("meter")
    seen = readings.where(F.col("region").isNotNull()).groupBy(meter, "region").agg(agg_count().alias("n"))
    seen = written_back(seen, "meter-spellings")
    spellings = seen.groupBy("region").agg(F.sum("n").alias("n")).withColumn("form", normalize_region_text("region"))
    spellings = written_back(spellings, "region-spellings")
    written = spellings.groupBy("form").agg(F.min(F.struct(-F.col("n"), "region")).alias("best")).select("form", F.col("best.region").alias("home"))
    forms = seen.where(F.col("meter").isNotNull()).join(spellings.select("region", "form"), "region").groupBy("meter", "form").agg(F.sum("n").alias("n"))
    return (
        forms.groupBy("meter").agg(F.min(F.struct(-F.col("n"), "form")).alias("best")).select("meter", F.col("best.form").alias("form"))
        .join(written, "form")
        .select("meter", "home")
    )


def _copies_counted(readings: DataFrame) -> DataFrame:
    """The readings with their number of ``copies``, those that came very often as one row.

    Copies share one task when readings are compared, so a reading that was sent again
    and again is counted first.  Unusable rows are counted here too.  Spark's sketch names
    every reading with at least ``OFTEN`` of the rows and never more than ``1 / OFTEN``;
    others among them do no harm.
    """
    sent = F.xxhash64("meter_id", "timestamp", "received_at")
    often = readings.select(sent.alias("sent")).stat.freqItems(["sent"], OFTEN).first()[0] or []
    first = ~is_usable() | sent.isin(often)
    return readings.where(~first).withColumn("copies", F.lit(1).cast("bigint")).unionByName(reading_dedup(readings.where(first)))


def judge_readings(readings: DataFrame) -> DataFrame:
    """Every distinct raw row with ``outcome``, ``reason`` and ``copies``: kept once, or removed as often as it came.

    Of the usable rows of a meter and time the one received last is kept, then the one
    with the larger consumption; others are ``superseded``, and further copies of the
    kept row go as ``copy``.  All columns decide the order, so copies are neighbours and
    share a rank: one shuffle serves to count them and to compare re-reads.
    """
    rows = _copies_counted(readings.select(*LANDED_COLUMNS))
    # Copies may differ in the sign of a zero, which adding zero removes.
    rows = rows.withColumns({c: F.col(c) + F.lit(0.0) for c in DOUBLE_COLUMNS})
    usable = is_usable()
    # Unusable rows are not compared; a hash of their own spreads them.
    place = [F.when(usable, uniform_meter()), "timestamp", F.when(~usable, F.xxhash64(*LANDED_COLUMNS))]
    order = [F.col(c).desc_nulls_last() for c in ("received_at", KWH, *(c for c in LANDED_COLUMNS if c not in ("received_at", KWH)))]
    received = Window.partitionBy(*place).orderBy(*order)
    rows = rows.select("*", F.row_number().over(received).alias("row"), F.rank().over(received).alias("rank"), agg_count().over(received).alias("up_to"))
    # An ordered window counts up to the last copy of the current row.
    rows = rows.where(F.col("row") == F.col("rank")).withColumn("n", F.col("copies") * (F.col("up_to") - F.col("rank") + 1)).drop("copies")
    reason = (
        F.when(F.col("meter_id").isNull(), "no meter")
        .when(F.col("timestamp").isNull(), "no time")
        .when(~is_number(KWH), "no consumption")
        .when(F.col("rank") > 1, "superseded")
    )
    part = lambda outcome, why, n: F.struct(F.lit(outcome).alias("outcome"), why.cast("string").alias("reason"), n.cast("bigint").alias("copies"))
    kept = F.array(part(KEPT, F.lit(None), F.lit(1)), part(REMOVED, F.lit("copy"), F.col("n") - 1))
    parts = F.when(F.col("reason").isNull(), kept).otherwise(F.array(part(REMOVED, F.col("reason"), F.col("n"))))
    return rows.withColumn("reason", reason).select(*LANDED_COLUMNS, F.inline(parts)).where("copies > 0")


def conform_readings(readings: DataFrame) -> DataFrame:
    """All judged rows, the kept ones repaired: uniform meter code, home region, NaN as null, clamped voltage and power factor."""
    homes = written_back(home_regions(readings), "home-regions")
    kept = F.col("outcome") == KEPT
    repaired = {c: nan_to_null(c) for c in DOUBLE_COLUMNS}
    repaired["voltage"] = clamp(repaired["voltage"], *VOLTAGE_BOUNDS)
    repaired["power_factor"] = clamp(repaired["power_factor"], *POWER_FACTOR_BOUNDS)
    repaired |= {"meter_id": F.col("meter"), "region": F.col("home")}
    return (
        judge_readings(readings)
        .withColumn("meter", F.when(kept, uniform_meter()))
        .join(homes, "meter", "left")
        .select(*[F.when(kept, repaired[c]).otherwise(F.col(c)).alias(c) if c in repaired else F.col(c) for c in LANDED_COLUMNS], "outcome", "reason", "copies")
    )


def hourly_series(conformed: DataFrame, max_fill_hours: int = 24) -> DataFrame:
    """Consumption per meter and clock hour, with gaps of up to ``max_fill_hours`` filled on a straight line.

    Hours are compared within a month of a meter; the first hour of each later month
    reaches the month before as one row.  So a busy meter's series is spread over
    many tasks, and gaps are filled across their borders.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).cast("timestamp_ntz")
    hours = (
        conformed.where(F.col(KWH) >= 0)
        .groupBy("meter_id", F.trunc("timestamp", "month").alias("month"), hour.alias("hour_start"))
        .agg(F.sum(KWH).alias("kwh"), agg_count().alias("readings"))
        .where(F.col("meter_id").isNotNull() & F.col("month").isNotNull())
        .repartition("meter_id", "month")
    )
    # A point holds all columns of an hour, so that both uses of the hours plan identically and share one shuffle.
    point = F.struct("hour_start", "kwh", "readings")
    firsts = hours.groupBy("meter_id", "month").agg(F.min(point).alias("first"))
    following = firsts.select("meter_id", "month", F.lead("first").over(Window.partitionBy("meter_id").orderBy("month")).alias("next_month"))
    within = F.lead(point).over(Window.partitionBy("meter_id", "month").orderBy("hour_start"))
    gaps = (
        hours.withColumn("later", within)
        .join(following, ["meter_id", "month"])
        .withColumn("later", F.coalesce("later", "next_month"))
        .withColumn("missing", F.coalesce(F.timestamp_diff("HOUR", F.col("hour_start"), F.col("later.hour_start")) - 1, F.lit(0)))
        .withColumn("filled", F.when(F.col("missing") <= max_fill_hours, F.col("missing")).otherwise(0))
    )
    step = (F.col("later.kwh") - F.col("kwh")) / (F.col("missing") + 1)
    return gaps.select("*", F.explode(F.sequence(F.lit(0), F.col("filled").cast("int"))).alias("i")).select(
        "meter_id",
        (F.col("hour_start") + F.make_dt_interval(hours=F.col("i"))).alias("hour_start"),
        F.when(F.col("i") == 0, F.col("kwh")).otherwise(F.col("kwh") + step * F.col("i")).alias("kwh"),
        F.when(F.col("i") == 0, F.col("readings")).otherwise(0).cast("bigint").alias("readings"),
    )
