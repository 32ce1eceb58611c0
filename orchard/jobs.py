"""Ready-made jobs: each takes a SparkSession and the folder holding the input
Parquet tables, and returns the result DataFrame (lazily; nothing is collected).

These are the entry points a scheduler or notebook calls.  Each builds its plan
from the raw tables, so its work grows with the data it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import profiling
from orchard.plans import orders as shop
from orchard.plans import catalog, forecasting, people, sales, schedule, schedule_causes, series
from orchard.session import new_folder, state_folder
from orchard.sources.files import export_table, read_csv
from orchard.sources.tables import declared_columns, read_table


def _saved(df: DataFrame, folder: str, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table to ``folder/table`` as Parquet and return what was written."""
    return df.sparkSession.read.parquet(export_table(df, f"{folder}/{table}", partition_by=partition_by))


# ---------------------------------------------------------------- schedule

def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = schedule.clean_cases(read_table(spark, data_dir, "surgical_cases"))
    return accepted


def _report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.cases_with_gaps(_cases(spark, data_dir))


def _save_cases(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the typed ``cases`` and the ``rejects``; the export is parsed once, into a folder of its own."""
    raw = read_table(spark, data_dir, "surgical_cases")
    staged = _saved(schedule.staged_cases(raw), new_folder(spark, "staged_cases"), "rows")
    export_table(schedule.rejected_cases(staged), f"{folder}/rejects")
    return _saved(schedule.accepted_cases(staged), folder, "cases")


def _save_enriched(cases: DataFrame, folder: str, table: str) -> DataFrame:
    """Write the enriched cases to ``folder/table``, in a folder for each month."""
    enriched = schedule.enrich_cases(cases)
    by_month = enriched.withColumn("encounter_month", F.date_format("encounter_date", "yyyy-MM"))
    return _saved(by_month, folder, table, ("encounter_month",)).select(enriched.columns)


def cases_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ``cases`` and the ``rejects`` under ``out_dir`` (default: a new folder
    under the checkpoint root) and return the cases."""
    return _save_cases(spark, data_dir, out_dir or new_folder(spark, "cases_ingest"))


def cases_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = schedule.clean_cases(read_table(spark, data_dir, "surgical_cases"))
    return rejects


def cases_enrich(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched ``cases`` under ``out_dir``, in a folder for each month, and return them."""
    return _save_enriched(_cases(spark, data_dir), out_dir or new_folder(spark, "cases_enrich"), "cases")


REPORT_CSV_SCHEMA = ("cpt_code bigint, cpt_description string, service string, booked_time_min bigint, "
                     "case_count bigint, avg_in_room_time_min double")


def schedule_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw export to the saved report of booked against actual time per procedure.

    Writes ``cases``, ``rejects`` and ``enriched`` as Parquet and ``report`` as CSV under
    ``out_dir`` (default: a new folder for each run) and returns the report as read back.
    """
    folder = out_dir or new_folder(spark, "schedule_report")
    enriched = _save_enriched(_save_cases(spark, data_dir, folder), folder, "enriched")
    path = export_table(schedule.booked_vs_actual_by_code(enriched), f"{folder}/report", "csv")
    return read_csv(spark, path, REPORT_CSV_SCHEMA, multiline=True)


def load_case_exports(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Load case exports that arrive as CSV files, one row per record.

    Malformed records keep their text in ``malformed_record`` and are also written to
    ``malformed`` under ``out_dir``; the files are read once, into ``records``.
    """
    folder = out_dir or new_folder(spark, "case_exports")
    records = read_csv(spark, csv_path, "surgical_cases", multiline=True, malformed="malformed_record")
    saved = _saved(records, folder, "records")
    export_table(saved.where("malformed_record is not null").select("malformed_record"), f"{folder}/malformed")
    return saved


def case_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_input(spark, data_dir).select("encounter_id", *schedule.GAP_COLUMNS)


def case_booking_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = schedule.enrich_cases(_cases(spark, data_dir))
    return schedule.add_booking_variance(enriched).select(
        "encounter_id", *schedule.VARIANCE_COLUMNS)


def case_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = schedule.enrich_cases(_cases(spark, data_dir))
    out = schedule.add_neighbours(enriched)
    cols = [f"prior_{c}" for c in schedule.NEIGHBOUR_COLUMNS]
    cols += [f"next_{c}" for c in schedule.NEIGHBOUR_COLUMNS]
    cols += [f"next_{c}" for c in schedule.NEXT_ONLY_COLUMNS]
    return out.select("encounter_id", *cols)


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_report_input(spark, data_dir))
    job.__name__ = fn.__name__
    job.__doc__ = f"{fn.__name__} over the enriched cases of `data_dir`."
    return job


room_time_by_service = _report(schedule.room_time_by_service)
room_time_by_procedure = _report(schedule.room_time_by_procedure)
late_totals = _report(schedule.late_totals)
late_by_service = _report(schedule.late_by_service)
overrun_by_suite = _report(schedule.overrun_by_suite)
first_case_lateness = _report(schedule.first_case_lateness)
lateness_with_successor = _report(schedule.lateness_with_successor)
knock_on_lateness = _report(schedule.knock_on_lateness)
late_by_sequence = _report(schedule.late_by_sequence)
end_of_day_by_suite = _report(schedule.end_of_day_by_suite)
end_of_day_overall = _report(schedule.end_of_day_overall)
end_of_day_procedure_end = _report(schedule.end_of_day_procedure_end)
booking_variance_bins = _report(schedule.booking_variance_bins)
booking_variance_what_if = _report(schedule.booking_variance_what_if)
turnaround_overall = _report(schedule.turnaround_overall)
turnaround_by_service = _report(schedule.turnaround_by_service)
turnaround_by_prior_late = _report(schedule.turnaround_by_prior_late)
cases_per_day = _report(schedule.cases_per_day)
utilization_by_weekday = _report(schedule.utilization_by_weekday)
utilization_by_suite = _report(schedule.utilization_by_suite)
utilization_by_service = _report(schedule.utilization_by_service)
utilization_by_service_suite = _report(schedule.utilization_by_service_suite)
planned_gap_histogram = _report(schedule.planned_gap_histogram)
planned_gap_by_service = _report(schedule.planned_gap_by_service)
overlap_summary = _report(schedule.overlap_summary)
overlap_cases = _report(schedule.overlap_cases)
required_gap = _report(schedule.required_gap)
booked_times_per_code = _report(schedule.booked_times_per_code)
code_booking_detail = _report(schedule.code_booking_detail)
booked_vs_actual_by_code = _report(schedule.booked_vs_actual_by_code)
booked_vs_actual_by_service = _report(schedule.booked_vs_actual_by_service)
lateness_cooccurrence = _report(schedule.lateness_cooccurrence)
lateness_successor_totals = _report(schedule.lateness_successor_totals)
lateness_funnel = _report(schedule.lateness_funnel)
late_counts_by_service = _report(schedule.late_counts_by_service)
late_counts_by_service_code = _report(schedule.late_counts_by_service_code)
case_box_stats = _report(schedule.case_box_stats)
early_start_counts = _report(schedule.early_start_counts)
services_per_suite = _report(schedule.services_per_suite)
suites_per_service = _report(schedule.suites_per_service)
missing_workdays = _report(schedule.missing_workdays)
late_start_effect = _report(schedule.late_start_effect)
buffer_what_if = _report(schedule.buffer_what_if)
rebook_from_history = _report(schedule.rebook_from_history)
turnaround_after_late = _report(schedule.turnaround_after_late)
overrun_quantiles_approx = _report(schedule.overrun_quantiles_approx)
rebooking_impact = _report(schedule_causes.rebooking_impact)


def _enriched_report(fn):
    """A report that needs no successor gaps."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(schedule.enrich_cases(_cases(spark, data_dir)))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


overrun_predictors = _enriched_report(schedule_causes.overrun_predictors)
delay_causes_by_service = _enriched_report(schedule_causes.delay_causes_by_service)
staffing_by_hour = _enriched_report(schedule_causes.staffing_by_hour)


# ---------------------------------------------------------------- sales


def _sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_fact(
        read_table(spark, data_dir, "wholesale_orders"),
        read_table(spark, data_dir, "order_channels"),
        read_table(spark, data_dir, "customer_types"),
    )


def sales_fact_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ``sales_fact`` table under ``out_dir`` and return it."""
    return _saved(_sales_fact(spark, data_dir), out_dir or new_folder(spark, "sales_fact_build"), "sales_fact")


def sales_by_quarter_category_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_quarter_category_type(_sales_fact(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_rollup(_sales_fact(spark, data_dir))


def sales_quarter_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_quarter_change(_sales_fact(spark, data_dir))


def latest_quarter_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.latest_quarter_review(_sales_fact(spark, data_dir))


# ---------------------------------------------------------------- shop orders


def _shop_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, data_dir, t) for t in ("shop_orders", "shop_customers", "shop_order_items"))


def _save_broken_links(orders: DataFrame, customers: DataFrame, items: DataFrame, folder: str) -> None:
    export_table(shop.orders_without_customer(orders, customers), f"{folder}/orders_without_customer")
    export_table(shop.items_without_order(items, orders), f"{folder}/items_without_order")


def shop_orders_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed ``orders``, ``customers`` and ``items`` under ``out_dir``, with the orders
    and items whose customer or order is missing beside them, and return the orders."""
    orders, customers, items = _shop_tables(spark, data_dir)
    folder = out_dir or new_folder(spark, "shop_orders_load")
    _save_broken_links(orders, customers, items, folder)
    export_table(customers, f"{folder}/customers")
    export_table(shop.typed_items(items), f"{folder}/items")
    return _saved(shop.orders_load(orders, customers, items), folder, "orders")


def shop_reference_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count broken links between the shop's exports; the orders without a customer and the
    items without an order are written under ``out_dir``."""
    tables = _shop_tables(spark, data_dir)
    _save_broken_links(*tables, out_dir or new_folder(spark, "shop_reference_check"))
    return shop.reference_check(*tables)


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.repeat_customers(read_table(spark, data_dir, "shop_customers"))


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.order_date_range(read_table(spark, data_dir, "shop_orders"))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.daily_order_volume(read_table(spark, data_dir, "shop_orders"))


def peak_order_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.peak_order_day(read_table(spark, data_dir, "shop_orders"))


def weekday_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.weekday_order_volume(read_table(spark, data_dir, "shop_orders"))


def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.orders_without_items(
        read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shop_order_items"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers, items = _shop_tables(spark, data_dir)
    return people.customer_history(customers, orders, items)


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.customer_address_history(*_shop_tables(spark, data_dir)[:2])


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.purchase_cohorts(*_shop_tables(spark, data_dir)[:2])


# ---------------------------------------------------------------- profiles

# The table each ready-made profile job describes; the operators take any DataFrame.
PROFILED_TABLE = "shop_customers"
DESCRIBED_TABLE = "shop_order_items"
SHAPED_TABLE = "stock_prices"


def column_profile(spark: SparkSession, data_dir: str, table: str = PROFILED_TABLE) -> DataFrame:
    return profiling.column_profile(read_table(spark, data_dir, table))


def distinct_profile(spark: SparkSession, data_dir: str, table: str = PROFILED_TABLE) -> DataFrame:
    return profiling.distinct_profile(read_table(spark, data_dir, table))


def approx_distinct_profile(spark: SparkSession, data_dir: str,
                            table: str = PROFILED_TABLE) -> DataFrame:
    return profiling.approx_distinct_profile(read_table(spark, data_dir, table))


def candidate_keys(spark: SparkSession, data_dir: str, table: str = PROFILED_TABLE) -> DataFrame:
    return profiling.candidate_keys(read_table(spark, data_dir, table))


def describe_profile(spark: SparkSession, data_dir: str, table: str = DESCRIBED_TABLE) -> DataFrame:
    return profiling.describe_profile(read_table(spark, data_dir, table))


def approx_describe_profile(spark: SparkSession, data_dir: str,
                            table: str = DESCRIBED_TABLE) -> DataFrame:
    return profiling.approx_describe_profile(read_table(spark, data_dir, table))


def table_shape(spark: SparkSession, data_dir: str, table: str = SHAPED_TABLE) -> DataFrame:
    return profiling.table_shape(read_table(spark, data_dir, table))


# ---------------------------------------------------------------- book catalog

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def _crawl(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return catalog.read_crawl(_pages(spark, data_dir), *kinds)


def _nominees(fetches: DataFrame) -> DataFrame:
    return catalog.category_nominees(catalog.category_links(fetches), fetches)


def _book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = _crawl(spark, data_dir)
    return catalog.book_details(_nominees(fetches), catalog.book_fields(fetches))


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.page_elements_links(_pages(spark, data_dir))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_links(_crawl(spark, data_dir, "index"))


def category_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _nominees(_crawl(spark, data_dir, "index", "category"))


def page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    fetches = _crawl(spark, data_dir, "index", "category")
    return catalog.page_rejects(_nominees(fetches), fetches)


def _book_columns(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return catalog.book_fields(_crawl(spark, data_dir, "book")).select("book_url", *cols)


def book_title_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "title", "author")


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "avg_rating", "ratings", "reviews")


def book_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "pages", "publication_date")


def book_price_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "kindle_price")


def book_author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_columns(spark, data_dir, "books", "followers", "books_count", "followers_count")


def book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return _book_details(spark, data_dir)


def books_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.books_clean(_book_details(spark, data_dir)).select(
        "category_url", "book_id", "publication_date", "avg_rating", "price", "numeric_pages")


def books_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.books_ranked(_book_details(spark, data_dir))


def rating_sum_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.rating_sum_by_category(catalog.books_clean(_book_details(spark, data_dir)))


def votes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.votes_by_category(_book_details(spark, data_dir))


def repeated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.repeated_titles(_book_details(spark, data_dir))


def vote_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.vote_correlations(_book_details(spark, data_dir))


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranked catalog and the rejected links as CSV in a new folder under the
    checkpoint root, and return the catalog as read back from its CSV file."""
    out_dir = f"{state_folder(spark, 'catalog_build', data_dir)}/{uuid.uuid4().hex}"
    catalog_path, _ = catalog.write_catalog(_pages(spark, data_dir), out_dir)
    return catalog.read_catalog(spark, catalog_path)


# ---------------------------------------------------------------- time series

SERIES_TABLE = "stock_prices"


def _series_grid(spark: SparkSession, data_dir: str, table: str):
    key, unit = series.SERIES_TABLES[table]
    names = [c for c, _ in declared_columns(table)][2:]
    raw = series.standardize(read_table(spark, data_dir, table), key, names)
    return series.regular_grid(raw, unit), names, unit


def _split_grid(spark: SparkSession, data_dir: str, table: str):
    grid, names, unit = _series_grid(spark, data_dir, table)
    return series.holdout(grid), names, unit


def _moments(spark: SparkSession, data_dir: str, table: str):
    split, names, unit = _split_grid(spark, data_dir, table)
    return series.moments(split), names


def series_grid(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    return series.grid_rows(_series_grid(spark, data_dir, table)[0])


def holdout_split(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    return series.holdout_rows(_split_grid(spark, data_dir, table)[0])


def lagged_series(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                  p: int = 12) -> DataFrame:
    grid, names, _ = _series_grid(spark, data_dir, table)
    return series.lagged(grid, names, p)


def series_correlation(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    grid, names, _ = _series_grid(spark, data_dir, table)
    return series.correlations(grid, names)


def var_fit(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE, p: int = 1) -> DataFrame:
    mom, names = _moments(spark, data_dir, table)
    return series.var_fit(mom, names, p)


def var_summary(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                p: int = 1) -> DataFrame:
    return series.var_summary(_moments(spark, data_dir, table)[0], p)


def var_lag_scan(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    return series.var_lag_scan(_moments(spark, data_dir, table)[0])


def var_select_order(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    return series.var_select_order(_moments(spark, data_dir, table)[0])


def granger_tests(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                  test: str = "ssr_chi2test") -> DataFrame:
    mom, names = _moments(spark, data_dir, table)
    return series.granger(mom, names, test=test)


def granger_matrix(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                   test: str = "ssr_chi2test") -> DataFrame:
    mom, names = _moments(spark, data_dir, table)
    return series.granger_matrix(series.granger(mom, names, test=test), names)


def johansen_trace(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                   alpha: float = 0.05) -> DataFrame:
    return series.johansen(_moments(spark, data_dir, table)[0], alpha=alpha)


def adf_test(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    mom, names = _moments(spark, data_dir, table)
    return series.adf(mom, names)


def _residuals(spark: SparkSession, data_dir: str, table: str, p: int) -> DataFrame:
    split, names, _ = _split_grid(spark, data_dir, table)
    coefs = series.var_coefficients(series.moments(split), p)
    return series.var_residuals(split, coefs, names, p)


def var_residuals(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                  p: int = 1) -> DataFrame:
    return _residuals(spark, data_dir, table, p).drop("period")


def durbin_watson(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE,
                  p: int = 1) -> DataFrame:
    return series.durbin_watson(_residuals(spark, data_dir, table, p))


def _forecasts(spark: SparkSession, data_dir: str, table: str, p: int = 1, steps: int = 7):
    split, names, unit = _split_grid(spark, data_dir, table)
    coefs = series.var_coefficients(series.moments(split), p)
    return series.var_forecast(split, coefs, names, unit, p, steps), split, names


def var_forecast(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    return _forecasts(spark, data_dir, table)[0]


def forecast_vs_actual(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    fc, split, names = _forecasts(spark, data_dir, table)
    return series.forecast_vs_actual(fc, split, names)


def forecast_accuracy(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    fc, split, names = _forecasts(spark, data_dir, table)
    return series.forecast_accuracy(series.forecast_vs_actual(fc, split, names))


def var_forecast_intervals(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE, p: int = 1,
                           steps: int = 7, level: float = 0.95) -> DataFrame:
    split, names, unit = _split_grid(spark, data_dir, table)
    return forecasting.forecast_intervals(split, series.moments(split), names, unit, p, steps, level)


def var_irf(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE, p: int = 1,
            horizon: int = 10) -> DataFrame:
    mom, names = _moments(spark, data_dir, table)
    return forecasting.impulse_responses(mom, names, p, horizon)


def var_backtest(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE, p: int = 1,
                 steps: int = 7) -> DataFrame:
    grid, names, _ = _series_grid(spark, data_dir, table)
    return forecasting.backtest(grid, names, p, steps)


def var_auto_forecast(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    split, names, unit = _split_grid(spark, data_dir, table)
    return forecasting.auto_forecast(split, series.moments(split), names, unit)


def var_forecast_job(spark: SparkSession, data_dir: str, table: str = SERIES_TABLE) -> DataFrame:
    """Grid, split, fit VAR(1), forecast the held-out week and score it.

    Writes the gridded series (CSV with the time as a column), the forecasts and
    the accuracy table (Parquet) into a new folder under the checkpoint root, and
    returns the accuracy table as read back.  Every series gets accuracy rows;
    a series whose fit is singular or too short gets null metrics.
    """
    out_dir = f"{state_folder(spark, 'var_forecast_job', data_dir, table)}/{uuid.uuid4().hex}"
    key, unit = series.SERIES_TABLES[table]
    names = [c for c, _ in declared_columns(table)][2:]
    raw = series.standardize(read_table(spark, data_dir, table), key, names)
    # the grid is computed once into Parquet; the CSV copy and every later stage
    # read it back, so they neither recompute it nor depend on its lineage
    grid = spark.read.parquet(_save(series.regular_grid(raw, unit), f"{out_dir}/grid_table"))
    grid.select(series.KEY, "ts", *series.VALUES, "filled").write.mode("errorifexists") \
        .option("header", True).csv(f"{out_dir}/grid")
    split = series.holdout(grid)
    coefs = series.var_coefficients(series.moments(split), 1)
    forecasts = series.var_forecast(split, coefs, names, unit, 1, 7)
    forecasts.write.mode("errorifexists").parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    accuracy = series.forecast_accuracy(series.forecast_vs_actual(forecasts, split, names))
    accuracy.write.mode("errorifexists").parquet(f"{out_dir}/accuracy")
    return spark.read.parquet(f"{out_dir}/accuracy")


def _save(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path
