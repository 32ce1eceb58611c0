"""Why cases run late, what rebooking would change, and when staff are stretched.

The functions take the enriched cases of :mod:`orchard.plans.schedule`.  Neighbouring cases are
found in the room-and-day windows that these already come from, and everything that could
gather many cases of one room, procedure or hour is summed up before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.timeparse import add_minutes, minutes_between
from orchard.plans.schedule import LATE_THRESHOLD_MIN, day_window, rebook_from_history
from orchard.session import materialize


def summary(value: str) -> list[Column]:
    """Count, mean, variance and extremes of a value: what :func:`group_shares` needs of a part of a group."""
    return [F.count(value).alias("size"), F.avg(value).alias("mean"), F.var_pop(value).alias("variance"),
            F.min(value).alias("low"), F.max(value).alias("high")]


def group_shares(rows: DataFrame, value: str | None = None) -> DataFrame:
    """How much of the variance of ``value`` lies between the groups of each factor.

    ``rows`` has ``factor``, ``group_value`` and the value or, without ``value``, the
    :func:`summary` of a part of the group; a group may have many parts, none of them empty.
    Deviations are taken from the factor's mean, so they add up without loss however far the
    values lie from zero.
    """
    parts = rows if value is None else materialize(rows.groupBy("factor", "group_value").agg(*summary(value)))
    centres = parts.groupBy("factor").agg((F.sum(F.col("size") * F.col("mean")) / F.sum("size")).alias("centre"))
    distance = F.col("mean") - F.col("centre")
    groups = parts.join(centres, "factor").groupBy("factor", "group_value").agg(
        F.sum("size").alias("size"), F.sum(F.col("size") * distance).alias("distance"),
        F.sum(F.col("size") * (F.col("variance") + distance ** 2)).alias("squares"),
        F.min("low").alias("low"), F.max("high").alias("high"))
    sums = groups.groupBy("factor").agg(
        F.sum("size").alias("n"), F.count("*").alias("group_count"),
        F.sum(F.col("squares") - F.col("distance") ** 2 / F.col("size")).alias("within"),
        F.sum("squares").alias("total"), (F.min("low") < F.max("high")).alias("varies"))
    total, spare = F.col("total"), F.col("n") - F.col("group_count")
    adjusted = 1 - (F.col("within") / spare) / (total / (F.col("n") - 1))
    return sums.select(
        "factor", "n", "group_count",
        F.when(F.col("varies"), F.round(1 - F.col("within") / total, 6)).alias("explained_share"),
        F.when(F.col("varies") & (spare > 0), F.round(adjusted, 6)).alias("adjusted_share"))


def overrun_predictors(cases: DataFrame) -> DataFrame:
    """Share of the minutes over schedule that each suspected cause explains.

    Five causes: service, room, procedure, whether the first case of the room's day started
    late, and whether several services share the room.  Cases without a value for a cause are
    left out of it.
    """
    service = F.lower(F.trim("service", F.lit(" \t\n\r\x0b\x0c")))
    day = Window.partitionBy("or_suite", "encounter_date")
    first_late = F.max(F.when(F.col("surgery_order_by_day") == 1, F.col("started_late"))).over(day)
    known = cases.select("or_suite", "cpt_code", "minutes_over_schedule", service.alias("service"), first_late.alias("first_late"))
    # one row for each mix of causes: the rooms' services and all groups are put together from these
    mixes = materialize(known.groupBy("or_suite", "cpt_code", "service", "first_late").agg(*summary("minutes_over_schedule")))
    suites = mixes.groupBy(F.col("or_suite").alias("_suite")).agg(
        (F.min("service") < F.max("service")).alias("_shared"))
    placed = mixes.where(F.col("size") > 0).join(suites, F.col("or_suite") == F.col("_suite"), "left")
    causes = {"service": "service", "or_suite": "or_suite", "cpt_code": "cpt_code",
              "first_case_started_late": "first_late", "suite_shared": "_shared"}
    rows = placed.select("size", "mean", "variance", "low", "high", F.inline(F.array(*[
        F.struct(F.lit(factor).alias("factor"), F.col(c).cast("string").alias("group_value")) for factor, c in causes.items()])))
    shares = group_shares(rows.where(F.col("group_value").isNotNull()))
    every = cases.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, causes))).alias("factor"))
    return every.join(shares, "factor", "left").fillna(0, ["n", "group_count"])


def _delay(a: Column, b: Column) -> Column:
    """Minutes from a to b, 0 if b is earlier or either is missing."""
    return F.greatest(F.coalesce(minutes_between(a, b), F.lit(0)), F.lit(0))


def delay_causes_by_service(cases: DataFrame) -> DataFrame:
    """Split the minutes over schedule into a busy room, waiting, and cases longer than booked.

    The three parts add up to the whole on every row.  ``passed_on_min`` is how far cases
    reach into the planned time of their successor.
    """
    day = day_window()
    busy = _delay(F.col("or_schedule"), F.lag("wheels_out").over(day))
    passed_on = _delay(F.lead("or_schedule").over(day), F.col("wheels_out"))
    parts = cases.withColumns({"_busy": busy, "_passed_on": passed_on}).where(
        F.col("minutes_over_schedule").isNotNull() & F.col("wheels_in").isNotNull())
    return parts.groupBy("service", "ended_late").agg(
        F.count("*").alias("case_count"),
        F.sum("minutes_over_schedule").alias("over_schedule_min"),
        F.sum("_busy").alias("room_busy_min"),
        F.sum(F.col("scheduled_to_wheels_in_min") - F.col("_busy")).alias("start_wait_min"),
        F.sum(F.col("wheels_in_to_wheels_out_min") - F.col("booked_time_min")).alias("over_booking_min"),
        F.sum("_passed_on").alias("passed_on_min"))


def rebooking_impact(cases: DataFrame, step: int = 15) -> DataFrame:
    """Late ends, double bookings and ends of day as booked, and if codes were booked by history.

    ``cases`` has the gap columns too.  The suggested times are a table of one row for each
    code, computed from the same cases; codes without observed room times keep their booking.
    """
    base = materialize(cases.select(
        "or_suite", "encounter_date", "cpt_code", "booked_time_min", "wheels_in_to_wheels_out_min",
        "or_schedule", "wheels_out", "next_or_schedule"))
    history = rebook_from_history(base, step).select(F.col("cpt_code").alias("_code"), "suggested_booked_min")
    planned = base.join(history, F.col("cpt_code").eqNullSafe(F.col("_code")), "left").withColumns({
        "booked": F.col("booked_time_min"), "suggested": F.coalesce("suggested_booked_min", "booked_time_min")})
    scenarios = ("booked", "suggested")
    days = planned.withColumns({f"{s}_end": add_minutes(F.col("or_schedule"), F.col(s)) for s in scenarios}).groupBy(
        "or_suite", "encounter_date").agg(F.max("wheels_out").alias("out"), *[column for s in scenarios for column in (
            F.sum(s).alias(f"{s}_min"),
            F.count_if(minutes_between(F.col(f"{s}_end"), F.col("wheels_out")) > LATE_THRESHOLD_MIN).alias(f"{s}_late"),
            F.count_if(minutes_between(F.col(f"{s}_end"), F.col("next_or_schedule")) < 0).alias(f"{s}_double"),
            F.max(f"{s}_end").alias(f"{s}_last"))])
    totals = days.agg(*[F.struct(
        F.lit(s).alias("scenario"), F.sum(f"{s}_min").alias("booked_min"),
        F.coalesce(F.sum(f"{s}_late"), F.lit(0)).alias("ended_late"),
        F.coalesce(F.sum(f"{s}_double"), F.lit(0)).alias("double_booked"),
        F.avg(minutes_between(F.col(f"{s}_last"), F.col("out"))).alias("avg_end_of_day_diff")).alias(s) for s in scenarios])
    return totals.select(F.inline(F.array(*scenarios)))


def staffing_by_hour(cases: DataFrame) -> DataFrame:
    """Minutes and largest number of cases under way in every clock hour, planned and actual.

    Starts and ends are summed up per moment first, so an hour has as many rows as it has
    different times, however many rooms there are.
    """
    spans = cases.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(since).alias("since"), F.col(until).alias("until"))
        for kind, since, until in (("planned", "or_schedule", "scheduled_end_time"), ("actual", "wheels_in", "wheels_out"))
    ]))).where(F.col("since") < F.col("until"))
    hour = F.expr("interval 1 hour")
    inside = spans.select("*", F.explode(F.sequence(_hour(F.col("since")), F.col("until"), hour)).alias("hour_start")).where(
        F.col("hour_start") < F.col("until"))
    begin, end = F.greatest("since", "hour_start"), F.least("until", F.col("hour_start") + hour)
    changes = inside.select("hour_start", "kind", F.inline(F.array(*[
        F.struct(moment.alias("moment"), F.lit(change).alias("change"), minutes.alias("minutes"))
        for moment, change, minutes in ((begin, 1, minutes_between(begin, end)), (end, -1, F.lit(0).cast("long")))
    ]))).groupBy("hour_start", "kind", "moment").agg(F.sum("change").alias("change"), F.sum("minutes").alias("minutes"))
    under_way = F.sum("change").over(Window.partitionBy("hour_start", "kind").orderBy("moment"))

    def of(kind: str, column: str) -> Column:
        return F.when(F.col("kind") == kind, F.col(column)).otherwise(0)

    return changes.withColumn("cases", under_way).groupBy("hour_start").agg(
        F.sum(of("planned", "minutes")).alias("planned_min"), F.sum(of("actual", "minutes")).alias("actual_min"),
        F.max(of("planned", "cases")).alias("planned_peak"), F.max(of("actual", "cases")).alias("actual_peak"))


def _hour(moment: Column) -> Column:
    """Beginning of the clock hour of a time without a zone."""
    return moment - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(moment), F.second(moment).cast("decimal(18,6)"))
