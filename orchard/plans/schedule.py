"""Operating-room schedule adherence: typed cases, one sequencing pass, and reports.

All case-level columns (durations, day order, neighbours, gaps, booking variance)
come from a single window over (or_suite, encounter_date): one shuffle, one sort,
no self-joins.  Reports are plain aggregations over that enriched table, and the
filters that leave a service out run after sequencing, so an excluded case still
counts as a neighbour and keeps its place in the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.statistics import pearson
from orchard.functions.timeparse import (
    add_minutes,
    blank_to_null,
    minutes_between,
    clock_fields,
    clock_from_fields,
    date_from_fields,
    short_date_fields,
    weekday_sunday0,
)
from orchard.operators.quantiles import box_stats, exact_quantiles
from orchard.session import materialize

TIME_COLUMNS = ["or_schedule", "wheels_in", "start_time", "end_time", "wheels_out"]
CASE_COLUMNS = [
    "encounter_id", "encounter_date", "or_suite", "service", "cpt_code", "cpt_description",
    "booked_time_min", *TIME_COLUMNS,
]
# (output column, from, to): whole minutes between two case times.
DURATIONS = [
    ("scheduled_to_wheels_in_min", "or_schedule", "wheels_in"),
    ("or_schedule_to_start_min", "or_schedule", "start_time"),
    ("wheels_in_to_start_min", "wheels_in", "start_time"),
    ("start_to_end_min", "start_time", "end_time"),
    ("end_to_wheels_out_min", "end_time", "wheels_out"),
    ("wheels_in_to_wheels_out_min", "wheels_in", "wheels_out"),
    ("scheduled_to_wheels_out_min", "or_schedule", "wheels_out"),
]
DURATION_COLUMNS = [d[0] for d in DURATIONS]
ENRICHED_COLUMNS = [
    *CASE_COLUMNS, "day_of_week", "scheduled_end_time", *DURATION_COLUMNS,
    "minutes_over_schedule", "surgery_order_by_day", "next_encounter_id",
    "prior_encounter_id", "started_late", "ended_late",
]
VARIANCE_COLUMNS = [
    "surgical_time_vs_booked", "has_surgery_over_booked_time",
    "in_room_time_vs_booked", "has_in_room_time_over_booked_time",
]
GAP_COLUMNS = [
    "next_started_late", "next_ended_late", "turnaround_time_min",
    "time_to_next_scheduled_case_min", "scheduled_min_to_next_encounter",
]
# Columns copied from both neighbours by case_neighbours, in output order.
NEIGHBOUR_COLUMNS = [
    "service", *TIME_COLUMNS, *DURATION_COLUMNS, "surgery_order_by_day", *VARIANCE_COLUMNS,
    "started_late", "ended_late", "minutes_over_schedule",
]
NEXT_ONLY_COLUMNS = ["or_suite", "cpt_code", "cpt_description", "booked_time_min"]

DEFAULT_EXCLUDED_SERVICE = "Ophthalmology"
LATE_THRESHOLD_MIN = 5

# Proposed bookings for the what-if: the first matching code wins.
REBOOKED_MINUTES = [
    (28110, 150), (27445, 150), (27130, 150), (28055, 90), (28285, 90),
]

# Bins of booked minus room time; the edges are not symmetric around zero.
BOOKING_BINS = [
    ("Over 10 min late", lambda d: d < -10),
    ("5-10 min late", lambda d: d < -5),
    ("0-5 min late", lambda d: d < 0),
    ("On time", lambda d: d == 0),
    ("0-5 min early", lambda d: d < 5),
    ("5-10 min early", lambda d: d <= 10),
    ("Over 10 min early", lambda d: d > 10),
]


def day_window() -> Window:
    """Cases of one room and day in actual start order; ties broken by encounter id."""
    return Window.partitionBy("or_suite", "encounter_date").orderBy(
        F.col("start_time").asc_nulls_first(), F.col("encounter_id")
    )


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(cond, 1).otherwise(0)


# ---------------------------------------------------------------- ingest

def parse_cases(raw: DataFrame) -> DataFrame:
    """Parse the date and time text of every row; row by row, so it also runs on a
    stream.  Adds ``reason``: empty when the row parses, else every failing column.

    Text, fields and values are built in successive projections so each regular
    expression runs once per value.
    """
    parsed_cols = ["encounter_date", *TIME_COLUMNS]
    text = raw.select(*CASE_COLUMNS,
                      *[blank_to_null(F.col(c)).alias(f"_t_{c}") for c in parsed_cols])
    fields = text.select(
        "*", short_date_fields(F.col("_t_encounter_date")).alias("_f_encounter_date"),
        *[clock_fields(F.col(f"_t_{c}")).alias(f"_f_{c}") for c in TIME_COLUMNS])
    values = fields.select(
        "*", date_from_fields(F.col("_f_encounter_date")).alias("_p_encounter_date"),
        *[clock_from_fields(F.col(f"_f_{c}")).alias(f"_p_{c}") for c in TIME_COLUMNS])
    problems = [
        F.when(F.col(f"_t_{c}").isNotNull() & F.col(f"_p_{c}").isNull(), F.lit(f"unparseable {c}"))
        for c in parsed_cols
    ]
    return values.select(*CASE_COLUMNS, *[f"_p_{c}" for c in parsed_cols],
                         F.concat_ws("; ", *problems).alias("reason"))


def accepted_cases(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason") == "").select(
        *[F.col(f"_p_{c}").alias(c) if f"_p_{c}" in staged.columns else F.col(c)
          for c in CASE_COLUMNS]
    )


def rejected_cases(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason") != "").select(*CASE_COLUMNS, "reason")


def staged_cases(raw: DataFrame) -> DataFrame:
    """The distinct rows of the raw export with their parsed values and reject ``reason``."""
    # Parse first, then drop repeated rows by their original text: parsing is a
    # function of the row, so this equals parsing the distinct rows, and the
    # parse runs in the scan stage's projection rather than inside the
    # aggregate's result expressions (which would compile into one oversized,
    # never-JIT-compiled method).
    return parse_cases(raw.select(*CASE_COLUMNS)).dropDuplicates(CASE_COLUMNS)


def clean_cases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type the raw export: (accepted cases, rejected rows with their reason).

    Exact repeated rows are dropped first, so accepted plus rejected rows equal
    the distinct input rows.  Blank text is NULL; other text that does not parse
    sends the row to the rejects with every failing column named.
    """
    staged = staged_cases(raw)
    return accepted_cases(staged), rejected_cases(staged)


# ---------------------------------------------------------------- enrichment

def add_intervals(cases: DataFrame) -> DataFrame:
    """Weekday, scheduled end, the seven durations and minutes over schedule."""
    out = cases.withColumns({
        "day_of_week": weekday_sunday0(F.col("encounter_date")),
        "scheduled_end_time": add_minutes(F.col("or_schedule"), F.col("booked_time_min")),
        **{name: minutes_between(F.col(a), F.col(b)) for name, a, b in DURATIONS},
    })
    return out.withColumn(
        "minutes_over_schedule", minutes_between(F.col("scheduled_end_time"), F.col("wheels_out"))
    )


def add_late_flags(cases: DataFrame, threshold: int = LATE_THRESHOLD_MIN) -> DataFrame:
    """started_late / ended_late: strictly more than `threshold` minutes behind."""
    return cases.withColumns({
        "started_late": flag(F.col("scheduled_to_wheels_in_min") > threshold),
        "ended_late": flag(F.col("minutes_over_schedule") > threshold),
    })


def add_booking_variance(cases: DataFrame) -> DataFrame:
    """Booked minus surgical and room time, flagged when negative (no grace period)."""
    surgical = F.col("booked_time_min") - F.col("start_to_end_min")
    room = F.col("booked_time_min") - F.col("wheels_in_to_wheels_out_min")
    return cases.withColumns({
        "surgical_time_vs_booked": surgical,
        "has_surgery_over_booked_time": flag(surgical < 0),
        "in_room_time_vs_booked": room,
        "has_in_room_time_over_booked_time": flag(room < 0),
    })


def enrich_cases(cases: DataFrame, threshold: int = LATE_THRESHOLD_MIN) -> DataFrame:
    """The enriched cases table: durations, flags and day order with neighbour ids."""
    w = day_window()
    out = add_late_flags(add_intervals(cases), threshold).withColumns({
        "surgery_order_by_day": F.row_number().over(w),
        "next_encounter_id": F.lead("encounter_id").over(w),
        "prior_encounter_id": F.lag("encounter_id").over(w),
    })
    return out.select(*ENRICHED_COLUMNS)


def add_gaps(enriched: DataFrame) -> DataFrame:
    """Successor's late flags and the gaps to it.

    Each field has a `lead` of its own, so that only fields a report uses are shuffled, and once.
    """
    w = day_window()
    fields = ["started_late", "ended_late", "wheels_in", "or_schedule"]
    out = enriched.withColumns({f"_next_{c}": F.lead(c).over(w) for c in fields})
    return out.withColumns({
        "next_started_late": F.coalesce(F.col("_next_started_late"), F.lit(0)),
        "next_ended_late": F.coalesce(F.col("_next_ended_late"), F.lit(0)),
        "turnaround_time_min": minutes_between(F.col("wheels_out"), F.col("_next_wheels_in")),
        "time_to_next_scheduled_case_min": minutes_between(
            F.col("wheels_out"), F.col("_next_or_schedule")
        ),
        "scheduled_min_to_next_encounter": minutes_between(
            F.col("scheduled_end_time"), F.col("_next_or_schedule")
        ),
        "next_or_schedule": F.col("_next_or_schedule"),
    }).drop(*[f"_next_{c}" for c in fields])


def add_neighbours(enriched: DataFrame) -> DataFrame:
    """prior_* and next_* copies of the neighbours' fields beside each case.

    Missing neighbours give NULL everywhere except the four late flags, which are 0.
    """
    w = day_window()
    with_var = add_booking_variance(enriched)
    prior = F.lag(F.struct(*NEIGHBOUR_COLUMNS)).over(w)
    nxt = F.lead(F.struct(*NEIGHBOUR_COLUMNS, *NEXT_ONLY_COLUMNS)).over(w)
    staged = with_var.withColumns({"_prior": prior, "_next": nxt})
    cols = {}
    for side in ("prior", "next"):
        for c in NEIGHBOUR_COLUMNS:
            v = F.col(f"_{side}.{c}")
            if c in ("started_late", "ended_late"):
                v = F.when(F.col(f"_{side}").isNull(), F.lit(0)).otherwise(v)
            cols[f"{side}_{c}"] = v
    for c in NEXT_ONLY_COLUMNS:
        cols[f"next_{c}"] = F.col(f"_next.{c}")
    return staged.withColumns(cols).drop("_prior", "_next")


def cases_with_gaps(cases: DataFrame) -> DataFrame:
    """Typed cases to the enriched table plus successor gaps: the input of every report."""
    return add_gaps(enrich_cases(cases))


def kept(service_excluded: str | None) -> Column:
    """Cases whose service is known and not the excluded one."""
    if service_excluded is None:
        return F.lit(True)
    return F.col("service") != F.lit(service_excluded)


# ---------------------------------------------------------------- reports

def room_time_by_service(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("service")
            .agg(F.avg("wheels_in_to_wheels_out_min").alias("avg_surgery_time"))
            .orderBy("service"))


def room_time_by_procedure(cases: DataFrame, service: str = DEFAULT_EXCLUDED_SERVICE) -> DataFrame:
    return (cases.where(F.col("service") == F.lit(service))
            .groupBy("cpt_description")
            .agg(F.avg("wheels_in_to_wheels_out_min").alias("avg_surgery_time")))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def late_totals(cases: DataFrame) -> DataFrame:
    sl, el = F.col("started_late") == 1, F.col("ended_late") == 1
    return cases.agg(
        F.count(F.lit(1)).alias("case_count"),
        _count_if(sl).alias("started_late"),
        _count_if(el).alias("ended_late"),
        _count_if(sl & el).alias("both_late"),
    )


def late_by_service(cases: DataFrame) -> DataFrame:
    return cases.groupBy("service").agg(
        _count_if(F.col("ended_late") == 1).alias("ended_late"),
        F.count(F.lit(1)).alias("total_surgeries"),
        F.avg("minutes_over_schedule").alias("avg_late_time"),
    )


def overrun_by_suite(cases: DataFrame) -> DataFrame:
    return cases.groupBy("or_suite").agg(
        F.avg("minutes_over_schedule").alias("avg_min_over_schedule"),
        F.count(F.lit(1)).alias("num_encounters"),
    )


def first_case_lateness(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("surgery_order_by_day") == 1)
            .groupBy("ended_late").agg(F.count(F.lit(1)).alias("case_count")))


def lateness_with_successor(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("next_encounter_id").isNotNull())
            .groupBy("ended_late").agg(F.count(F.lit(1)).alias("case_count")))


def knock_on_lateness(cases: DataFrame) -> DataFrame:
    nsl, nel = F.col("next_started_late") == 1, F.col("next_ended_late") == 1
    return (cases.where((F.col("ended_late") == 1) & F.col("next_encounter_id").isNotNull())
            .agg(_count_if(nsl).alias("next_started_late"),
                 _count_if(nel).alias("next_ended_late"),
                 _count_if(nsl & nel).alias("next_both_late")))


def late_by_sequence(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE) -> DataFrame:
    sl, el = F.col("started_late") == 1, F.col("ended_late") == 1
    return (cases.where(kept(excluded)).groupBy("surgery_order_by_day")
            .agg(_count_if(sl).alias("started_late"), _count_if(el).alias("ended_late"),
                 _count_if(sl & el).alias("both_late"),
                 F.count(F.lit(1)).alias("num_encounters")))


def _room_day_end_diff(cases: DataFrame, actual_col: str, excluded: str | None) -> DataFrame:
    """Per room-day: latest actual end minus latest scheduled end, in whole minutes."""
    per_day = (cases.where(kept(excluded)).groupBy("encounter_date", "or_suite")
               .agg(F.max("scheduled_end_time").alias("scheduled_end_of_day"),
                    F.max(actual_col).alias("actual_end_of_day")))
    return per_day.withColumn(
        "diff", minutes_between(F.col("scheduled_end_of_day"), F.col("actual_end_of_day"))
    )


def end_of_day_by_suite(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE) -> DataFrame:
    return (_room_day_end_diff(cases, "wheels_out", excluded)
            .groupBy("or_suite").agg(F.avg("diff").alias("avg_end_of_day_diff")))


def end_of_day_overall(cases: DataFrame, excluded: str | None = DEFAULT_EXCLUDED_SERVICE,
                       actual_col: str = "wheels_out") -> DataFrame:
    return (_room_day_end_diff(cases, actual_col, excluded)
            .agg(F.avg("diff").alias("avg_end_of_day_diff")))


def end_of_day_procedure_end(cases: DataFrame) -> DataFrame:
    return end_of_day_overall(cases, excluded=None, actual_col="end_time")


def booking_bin(d: Column) -> Column:
    """Label of booked-minus-actual minutes; NULL stays NULL (first matching rule wins)."""
    expr = None
    for label, rule in BOOKING_BINS:
        expr = F.when(rule(d), label) if expr is None else expr.when(rule(d), label)
    return expr


def booking_variance_bins(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE,
                          booked: Column | None = None) -> DataFrame:
    booked = F.col("booked_time_min") if booked is None else booked
    d = booked - F.col("wheels_in_to_wheels_out_min")
    return (cases.where(kept(excluded))
            .groupBy(booking_bin(d).alias("actual_vs_booked"))
            .agg(F.count(F.lit(1)).alias("num_surgeries")))


def rebooked_minutes(overrides=REBOOKED_MINUTES) -> Column:
    """booked_time_min with listed codes overridden; the first listed value wins."""
    expr = None
    for code, minutes in overrides:
        cond = F.col("cpt_code") == code
        expr = F.when(cond, minutes) if expr is None else expr.when(cond, minutes)
    return expr.otherwise(F.col("booked_time_min")).cast("bigint")


def booking_variance_what_if(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE,
                             overrides=REBOOKED_MINUTES) -> DataFrame:
    return booking_variance_bins(cases, excluded, booked=rebooked_minutes(overrides))


def turnaround_overall(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE) -> DataFrame:
    return cases.where(kept(excluded)).agg(F.avg("turnaround_time_min").alias("avg_turnaround_min"))


def turnaround_by_service(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("service")
            .agg(F.avg("turnaround_time_min").alias("avg_turnaround_min"))
            .orderBy(F.col("avg_turnaround_min").desc()))


def turnaround_by_prior_late(cases: DataFrame, excluded: str = DEFAULT_EXCLUDED_SERVICE) -> DataFrame:
    """Turnaround after each case, grouped by the ended_late of the case before it.

    A predecessor of the excluded (or unknown) service counts as no predecessor.
    """
    prior = F.lag(F.when(kept(excluded), F.col("ended_late"))).over(day_window())
    return (cases.withColumn("prior_ended_late", prior)
            .groupBy("prior_ended_late")
            .agg(F.avg("turnaround_time_min").alias("avg_turnaround_min"))
            .orderBy(F.col("avg_turnaround_min").desc()))


def cases_per_day(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("encounter_date", "day_of_week")
            .agg(F.count(F.lit(1)).alias("surgeries"))
            .orderBy("encounter_date"))


def _utilization(cases: DataFrame, keys: list[str], with_surgical: bool = True,
                 with_schedule_span: bool = True, with_room_total: bool = False) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("total_surgeries"),
        F.count_distinct("encounter_date").alias("_days"),
        F.avg("booked_time_min").alias("avg_booked_time_min"),
    ]
    if with_surgical:
        aggs.append(F.avg("start_to_end_min").alias("avg_surgical_time_min"))
    aggs += [
        F.avg("wheels_in_to_wheels_out_min").alias("avg_in_room_time_min"),
        F.sum("booked_time_min").alias("total_booked_time_min"),
    ]
    if with_room_total:
        aggs.append(F.sum("wheels_in_to_wheels_out_min").alias("total_in_room_time_min"))
    if with_schedule_span:
        aggs += [F.min("or_schedule").alias("first_case"), F.max("or_schedule").alias("last_case")]
    out = cases.groupBy(*keys).agg(*aggs).withColumns({
        "avg_surgeries_per_day": F.expr("total_surgeries div _days"),
        "avg_time_over_booked_min": F.col("avg_in_room_time_min") - F.col("avg_booked_time_min"),
    })
    order = [*keys, "total_surgeries", "avg_surgeries_per_day", "avg_booked_time_min"]
    if with_surgical:
        order.append("avg_surgical_time_min")
    order += ["avg_in_room_time_min", "avg_time_over_booked_min", "total_booked_time_min"]
    if with_room_total:
        order.append("total_in_room_time_min")
    if with_schedule_span:
        order += ["first_case", "last_case"]
    return out.select(*order).orderBy(*keys)


def utilization_by_weekday(cases: DataFrame) -> DataFrame:
    return _utilization(cases, ["day_of_week"])


def utilization_by_suite(cases: DataFrame) -> DataFrame:
    return _utilization(cases, ["or_suite"])


def utilization_by_service(cases: DataFrame) -> DataFrame:
    return _utilization(cases, ["service"])


def utilization_by_service_suite(cases: DataFrame) -> DataFrame:
    return _utilization(cases, ["service", "or_suite"], with_surgical=False,
                        with_schedule_span=False, with_room_total=True)


def planned_gap_histogram(cases: DataFrame) -> DataFrame:
    return cases.groupBy("scheduled_min_to_next_encounter").agg(
        F.count(F.lit(1)).alias("case_count"))


def planned_gap_by_service(cases: DataFrame) -> DataFrame:
    return cases.groupBy("service", "scheduled_min_to_next_encounter").agg(
        F.count(F.lit(1)).alias("case_count"))


def overlap_summary(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("scheduled_min_to_next_encounter") < 0)
            .groupBy("service", "cpt_code", "scheduled_min_to_next_encounter")
            .agg(F.count(F.lit(1)).alias("case_count")))


def overlap_cases(cases: DataFrame) -> DataFrame:
    return cases.where(F.col("scheduled_min_to_next_encounter") < 0).select(
        "encounter_id", "or_schedule", "booked_time_min", "scheduled_end_time", "service",
        "or_suite", "next_or_schedule", "scheduled_min_to_next_encounter",
    )


def required_gap(cases: DataFrame) -> DataFrame:
    return (cases.where(F.col("next_or_schedule").isNotNull())
            .agg(F.avg("turnaround_time_min").alias("avg_required_time_between"),
                 F.count(F.lit(1)).alias("case_count")))


def booked_times_per_code(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("cpt_code")
            .agg(F.count_distinct("booked_time_min").alias("distinct_booked_times"))
            .orderBy(F.col("distinct_booked_times").desc(), "cpt_code"))


def code_booking_detail(cases: DataFrame, code: int = 66982) -> DataFrame:
    return (cases.where(F.col("cpt_code") == code)
            .groupBy("cpt_code", "cpt_description", "service", "booked_time_min")
            .agg(F.count(F.lit(1)).alias("case_count")))


def booked_vs_actual_by_code(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("cpt_code", "cpt_description", "service", "booked_time_min")
            .agg(F.count(F.lit(1)).alias("case_count"),
                 F.avg("wheels_in_to_wheels_out_min").alias("avg_in_room_time_min")))


def booked_vs_actual_by_service(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("service", "booked_time_min")
            .agg(F.count(F.lit(1)).alias("case_count"),
                 F.avg("wheels_in_to_wheels_out_min").alias("avg_in_room_time_min")))


def lateness_cooccurrence(cases: DataFrame) -> DataFrame:
    sl, el = F.col("started_late") == 1, F.col("ended_late") == 1
    nsl, nel = F.col("next_started_late") == 1, F.col("next_ended_late") == 1
    return cases.agg(
        _count_if(sl).alias("started_late"),
        _count_if(el).alias("ended_late"),
        _count_if(nel).alias("next_ended_late"),
        _count_if(nsl).alias("next_started_late"),
        _count_if(sl & nel).alias("started_late_and_next_ended_late"),
        _count_if(el & (F.col("next_ended_late") == 0)).alias("ended_late_and_next_not_ended_late"),
        _count_if(sl & el).alias("started_and_ended_late"),
        _count_if(el & nsl).alias("ended_late_and_next_started_late"),
        _count_if(sl & el & nsl).alias("started_ended_and_next_started_late"),
        _count_if(sl & el & nsl & nel).alias("all_four_late"),
    )


def lateness_successor_totals(cases: DataFrame) -> DataFrame:
    el = F.col("ended_late") == 1
    nsl, nel = F.col("next_started_late") == 1, F.col("next_ended_late") == 1
    return cases.agg(
        _count_if(F.col("started_late") == 1).alias("started_late"),
        _count_if(el).alias("ended_late"),
        _count_if(el & F.col("next_encounter_id").isNotNull()).alias("ended_late_with_next_case"),
        _count_if(nsl).alias("next_started_late"),
        _count_if(nel).alias("next_ended_late"),
        _count_if(nsl & nel).alias("next_start_end_both_late"),
    )


def lateness_funnel(cases: DataFrame) -> DataFrame:
    sl, el = F.col("started_late") == 1, F.col("ended_late") == 1
    nsl = F.col("next_started_late") == 1
    return (cases.where(F.col("next_encounter_id").isNotNull())
            .agg(_count_if(sl).alias("started_late"),
                 _count_if(sl & el).alias("started_and_ended_late"),
                 _count_if(sl & el & nsl).alias("started_ended_and_next_started_late")))


def late_counts_by_service(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("service")
            .agg(_count_if(F.col("started_late") == 1).alias("started_late"),
                 _count_if(F.col("ended_late") == 1).alias("ended_late"),
                 F.count(F.lit(1)).alias("total_surgeries"))
            .orderBy("service"))


def late_counts_by_service_code(cases: DataFrame) -> DataFrame:
    return (cases.groupBy("service", "cpt_code")
            .agg(_count_if(F.col("started_late") == 1).alias("started_late"),
                 _count_if(F.col("ended_late") == 1).alias("ended_late"),
                 F.count(F.lit(1)).alias("total_surgeries"))
            .orderBy("service", "cpt_code"))


# Seven box-plot views: (view, grouping column, value column).
BOX_VIEWS = [
    ("by_suite", "or_suite", "minutes_over_schedule"),
    ("by_service", "service", "minutes_over_schedule"),
    ("by_code", "cpt_code", "minutes_over_schedule"),
    ("by_booked", "booked_time_min", "minutes_over_schedule"),
    ("by_started_late", "started_late", "minutes_over_schedule"),
    ("by_prior_ended_late", "prior_ended_late", "minutes_over_schedule"),
    ("room_by_booked", "booked_time_min", "wheels_in_to_wheels_out_min"),
]


def case_box_stats(cases: DataFrame, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts for the seven views, as one table.

    The views are stacked into (view, group_value, value) rows by one `inline`,
    so a single grouped job computes all of them.
    """
    with_prior = cases.withColumn(
        "prior_ended_late", F.lag("ended_late").over(day_window())
    )
    rows = F.array(*[
        F.struct(F.lit(view).alias("view"), F.col(g).cast("string").alias("group_value"),
                 F.col(v).cast("double").alias("value"))
        for view, g, v in BOX_VIEWS
    ])
    long = (with_prior.select(F.inline(rows))
            .where(F.col("group_value").isNotNull() & F.col("value").isNotNull()))
    return box_stats(long, ["view", "group_value"], "value", whis=whis)


def early_start_counts(cases: DataFrame) -> DataFrame:
    return cases.agg(
        _count_if(F.col("scheduled_to_wheels_in_min") < 0).alias("early_wheels_in"),
        _count_if(F.col("or_schedule_to_start_min") < 0).alias("early_start"),
        F.count(F.lit(1)).alias("case_count"),
    )


def services_per_suite(cases: DataFrame) -> DataFrame:
    return cases.groupBy("or_suite").agg(
        F.count_distinct("service").alias("service_count"),
        F.count(F.lit(1)).alias("case_count"),
    )


def suites_per_service(cases: DataFrame) -> DataFrame:
    return cases.groupBy("service").agg(
        F.count_distinct("or_suite").alias("suite_count"),
        F.count(F.lit(1)).alias("case_count"),
    )


def missing_workdays(cases: DataFrame) -> DataFrame:
    """Monday-to-Friday dates inside the data's range with no case.

    The calendar is generated from one (min, max) row and so grows with the span
    of dates, not with the number of cases.
    """
    span = cases.agg(F.min("encounter_date").alias("lo"), F.max("encounter_date").alias("hi"))
    days = (span.where(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("missing_date")))
    workdays = days.withColumn("day_of_week", weekday_sunday0(F.col("missing_date"))).where(
        F.col("day_of_week").between(1, 5))
    seen = cases.select(F.col("encounter_date").alias("missing_date")).distinct()
    return workdays.join(seen, "missing_date", "left_anti").orderBy("missing_date")


def late_start_effect(cases: DataFrame) -> DataFrame:
    late_with_next = (F.col("started_late") == 1) & F.col("next_encounter_id").isNotNull()
    n = _count_if(late_with_next)
    return cases.agg(
        n.alias("late_start_cases"),
        F.try_divide(_count_if(late_with_next & (F.col("next_ended_late") == 1)).cast("double"),
                     F.nullif(n, F.lit(0)).cast("double"))
        .alias("p_next_ended_late_given_started_late"),
        pearson(F.col("scheduled_to_wheels_in_min"), F.col("minutes_over_schedule"))
        .alias("delay_overrun_corr"),
    )


def buffer_what_if(cases: DataFrame, extra_minutes: int = 15) -> DataFrame:
    """Late counts and end-of-day lateness as scheduled (0) and with a buffer before later cases.

    Both scenarios are produced by one `explode`, so the case table is read once.
    """
    scen = cases.select(
        "encounter_date", "or_suite", "or_schedule", "scheduled_end_time", "wheels_in",
        "wheels_out", "surgery_order_by_day",
        F.explode(F.array(F.lit(0), F.lit(extra_minutes))).alias("buffer_minutes"),
    )
    shift = (F.col("surgery_order_by_day") - 1) * F.col("buffer_minutes")
    shifted = scen.withColumns({
        "or_schedule": add_minutes(F.col("or_schedule"), shift),
        "scheduled_end_time": add_minutes(F.col("scheduled_end_time"), shift),
    }).withColumns({
        "sl": minutes_between(F.col("or_schedule"), F.col("wheels_in")) > LATE_THRESHOLD_MIN,
        "el": minutes_between(F.col("scheduled_end_time"), F.col("wheels_out")) > LATE_THRESHOLD_MIN,
    })
    counts = shifted.groupBy("buffer_minutes").agg(
        _count_if(F.col("sl")).alias("started_late"), _count_if(F.col("el")).alias("ended_late"))
    per_day = (shifted.groupBy("buffer_minutes", "encounter_date", "or_suite")
               .agg(F.max("scheduled_end_time").alias("s"), F.max("wheels_out").alias("a"))
               .withColumn("diff", minutes_between(F.col("s"), F.col("a"))))
    eod = per_day.groupBy("buffer_minutes").agg(F.avg("diff").alias("avg_end_of_day_diff"))
    return (counts.join(eod, "buffer_minutes", "left")
            .select(F.col("buffer_minutes").cast("int"), "started_late", "ended_late",
                    "avg_end_of_day_diff"))


def rebook_from_history(cases: DataFrame, step: int = 15) -> DataFrame:
    """Suggested booking per code: mean observed room time rounded up to a multiple of `step`."""
    out = cases.groupBy("cpt_code").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.count("wheels_in_to_wheels_out_min").alias("room_cases"),
        F.avg("wheels_in_to_wheels_out_min").alias("avg_in_room_time_min"),
    )
    return out.withColumn(
        "suggested_booked_min",
        (F.ceil(F.col("avg_in_room_time_min") / step) * step).cast("bigint"),
    )


def turnaround_after_late(cases: DataFrame, break_gap: int = 75) -> DataFrame:
    """Turnaround distribution after late and on-time cases, with and without planned breaks."""
    # equal turnarounds are counted first: counts, means and quantiles all come from this small table
    counted = materialize(cases.where(F.col("turnaround_time_min").isNotNull()).groupBy(
        "ended_late", "turnaround_time_min",
        (F.col("scheduled_min_to_next_encounter") < break_gap).alias("no_break"),
    ).agg(F.count(F.lit(1)).alias("cases")))
    pops = counted.select(
        "ended_late", "turnaround_time_min", "cases",
        F.explode(F.array(F.lit(True), F.when(F.col("no_break"), F.lit(False)))).alias("breaks_included"),
    ).where(F.col("breaks_included").isNotNull())
    keys = ["ended_late", "breaks_included"]
    stats = pops.groupBy(*keys).agg(
        F.sum("cases").alias("case_count"),
        (F.sum(F.col("turnaround_time_min") * F.col("cases")) / F.sum("cases")).alias("avg_turnaround_min"),
    )
    q = exact_quantiles(pops, keys, "turnaround_time_min", {"q1": 0.25, "median": 0.5, "q3": 0.75}, times="cases")
    return stats.join(q, keys, "left").select(
        *keys, "case_count", "avg_turnaround_min", "q1", "median", "q3")


def overrun_quantiles_approx(cases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of overrun per service (rank error ≈ 1/accuracy)."""
    pct = F.percentile_approx("minutes_over_schedule", [0.1, 0.5, 0.9], accuracy)
    out = cases.groupBy("service").agg(
        F.count("minutes_over_schedule").alias("n"), pct.alias("_p"))
    return out.select(
        "service", "n",
        F.col("_p")[0].cast("bigint").alias("p10"),
        F.col("_p")[1].cast("bigint").alias("p50"),
        F.col("_p")[2].cast("bigint").alias("p90"),
    )
