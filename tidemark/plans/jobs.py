"""End-to-end jobs: landing lines in, quarantine and CSV outputs out.

Each job parses its landing feed (bad lines are quarantined), computes one
result with the operators, and writes it as headerless CSV lines. ``run_job``
writes to a folder of the caller's; the query functions (``<job>(spark, folder)``)
run the same job into a new folder under the checkpoint folder. Both return the
result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import clocks, rolling as roll, rows
from tidemark.operators.timers import timer_average
from tidemark.plans import cars, purchases, sensors
from tidemark.operators.ingest import SCAN_LINE, first_bad_field, ingest_lines, parse_lines
from tidemark.plans.ingest import FORMATS, parse_feed
from tidemark.sinks.files import fan_out, materialize, refuse_existing, write_text
from tidemark.session import scratch_path
from tidemark.sources.tables import read_feed
from tidemark.sources.text import read_lines


@dataclass(frozen=True)
class Output:
    """One CSV target: the columns of a line and the save mode."""
    columns: tuple[str, ...]
    mode: str = "overwrite"


@dataclass(frozen=True)
class LineJob:
    feed: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    outputs: dict[str, Output]
    tap: bool = False
    event_time: bool = False

    def result(self, spark: SparkSession, folder: str) -> DataFrame:
        parsed = parse_feed(spark, folder, self.feed)
        return self.build(parsed.good, read_feed(spark, folder, self.feed))


def _probe_extract(good, _lines):
    return rows.filter_equals(good, "sensor_id", sensors.HOT_PROBE).select(
        "seq", "ts", "sensor_id", "temperature")


def _unit_conversion(good, _lines):
    mul, div, offset = sensors.CONVERSION
    return rows.expand_converted(good, "temperature", mul, div, offset, keep=["seq", "ts", "sensor_id"])


def _rolling_sum(good, _lines):
    return roll.rolling(good, "sensor_id", "temperature", ["sum"], carry="last").select(
        "seq", "ts", "sensor_id", "running_sum")


def _rolling_stats_last(good, _lines):
    return sensors.rolling_stats(good, carry="last")


def _rolling_stats_first(good, _lines):
    return sensors.rolling_stats(good, carry="first")


def _count_trigger(good, _lines):
    return roll.count_trigger(good, "sensor_id", "temperature", n=3, count_col="n")


def _count_window(good, _lines):
    return roll.count_window(good, "sensor_id", "temperature", n=3)


def _event_window_min(good, _lines):
    return sensors.event_window_min(good)


def _event_window_avg(good, _lines):
    return sensors.event_window_avg(good)


def _arrival_window_min(good, lines):
    # The input ends at the last arrival of any line, bad lines included.
    return clocks.closed_only(sensors.arrival_window_min(good), clocks.latest_time(lines, "arrival_time"))


def _timer_average(good, _lines):
    return timer_average(good, horizon="end_of_input")


def _sliding_arrival(good, _lines):
    return sensors.sliding_arrival_mean(good)


def _car_sliding(good, _lines):
    return cars.sliding_three_sum(good)


def _car_event_window(good, _lines):
    return cars.event_window_sum(good)


def _car_sessions(good, _lines):
    return cars.arrival_session_sum(good)


def _bulk_alert(good, _lines):
    return purchases.bulk_alerts(good)


def _site_records(good, _lines):
    return sensors.site_records(good)


_FANOUT = ("ts", "sensor_id")
JOBS: dict[str, LineJob] = {
    "sensor_probe_extract_job": LineJob("sensor_lines", _probe_extract,
                                        {"out": Output(("ts", "sensor_id", "temperature"))}),
    "sensor_unit_conversion_job": LineJob("sensor_lines", _unit_conversion,
                                          {"out": Output(("ts", "sensor_id", "value"), "errorifexists")}),
    "sensor_rolling_sum_job": LineJob("sensor_lines", _rolling_sum,
                                      {"out": Output(("ts", "sensor_id", "running_sum"), "errorifexists")}),
    "sensor_rolling_stats_fanout_job": LineJob("sensor_lines", _rolling_stats_last, {
        "-sum": Output(_FANOUT + ("running_sum",), "errorifexists"),
        "-min": Output(_FANOUT + ("running_min",), "errorifexists"),
        "-max": Output(_FANOUT + ("running_max",), "errorifexists")}),
    "sensor_rolling_first_fanout_job": LineJob("sensor_lines", _rolling_stats_first, {
        "-sum": Output(_FANOUT + ("running_sum",)),
        "-min": Output(_FANOUT + ("running_min",)),
        "-max": Output(_FANOUT + ("running_max",))}),
    "sensor_count_trigger_job": LineJob("sensor_lines", _count_trigger,
                                        {"out": Output(("ts", "sensor_id", "total"))}),
    "sensor_count_window_job": LineJob("sensor_lines", _count_window,
                                       {"out": Output(("ts", "sensor_id", "total"))}),
    "sensor_event_window_min_job": LineJob("sensor_lines", _event_window_min,
                                           {"out": Output(("ts", "sensor_id", "min_temperature"))}, event_time=True),
    "sensor_arrival_window_min_job": LineJob("sensor_lines", _arrival_window_min,
                                             {"out": Output(("ts", "sensor_id", "min_temperature"))}),
    "sensor_timer_average_job": LineJob("sensor_lines", _timer_average,
                                        {"out": Output(("sensor_id", "avg_temperature"))}),
    "sensor_event_window_avg_job": LineJob("sensor_lines", _event_window_avg,
                                           {"out": Output(("sensor_id", "avg_temperature"))}, event_time=True),
    "sensor_sliding_arrival_avg_job": LineJob("sensor_lines", _sliding_arrival,
                                              {"out": Output(("ts", "sensor_id", "avg_temperature"))}),
    "site_record_high_job": LineJob("sensor_lines", _site_records, {
        "out": Output(("ts", "site", "sensor_id", "temperature", "previous_high"))}),
    "car_sliding_three_sum_job": LineJob("car_lines", _car_sliding,
                                         {"out": Output(("ts", "car_id", "value_sum"))}, tap=True),
    "car_event_window_sum_job": LineJob("car_lines", _car_event_window,
                                        {"out": Output(("ts", "car_id", "value_sum"))}, event_time=True),
    "car_arrival_session_sum_job": LineJob("car_lines", _car_sessions,
                                           {"out": Output(("ts", "car_id", "value_sum"))}),
    "purchase_bulk_alert_job": LineJob("scan_lines", _bulk_alert, {
        "out": Output(("ts_ms", "product_id", "customer_id", "quantity"), "errorifexists")}),
}


def run_job(spark: SparkSession, name: str, folder: str, out_dir: str) -> DataFrame:
    """Run a job on its landing feed table in ``folder``; see :func:`run_job_on_lines`."""
    return run_job_on_lines(spark, name, read_feed(spark, folder, JOBS[name].feed), out_dir)


def run_job_on_text(spark: SparkSession, name: str, path: str, out_dir: str) -> DataFrame:
    """Run a job on raw text file(s): lines are numbered in file order and arrive with their file."""
    return run_job_on_lines(spark, name, read_lines(spark, path, arrival_col="arrival_time"), out_dir)


def run_job_on_lines(spark: SparkSession, name: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine bad lines, write the job's CSV output(s), and the parsed rows if it taps them.

    The lines are parsed into a typed table once, and the result is built from
    it. If an output that must not be replaced exists, nothing is written.

    ``lines`` has ``seq``, ``arrival_time`` and ``line``. Output folders are
    ``<out_dir>/<name><suffix>`` (``out`` has no suffix), ``<out_dir>/<name>-quarantine``,
    ``<out_dir>/<name>-parsed`` and, for jobs on event time, ``<out_dir>/<name>-impossible-times``.
    """
    job = JOBS[name]
    base = out_dir.rstrip("/") + "/" + name
    targets = {suffix: (out.columns, base + ("" if suffix == "out" else suffix), out.mode)
               for suffix, out in job.outputs.items()}
    refuse_existing(spark, [path for _, path, mode in targets.values() if mode == "errorifexists"])
    typed, bad = ingest_lines(lines, FORMATS[job.feed], scratch_path(spark, f"{name}-lines"))
    bad.write.mode("overwrite").parquet(base + "-quarantine")
    if job.tap:
        typed.write.mode("overwrite").parquet(base + "-parsed")
    if job.event_time:
        typed = _set_aside_impossible_times(typed, base)
    return fan_out(job.build(typed, lines), targets, label=name)


def _set_aside_impossible_times(typed: DataFrame, base: str) -> DataFrame:
    """Writes the rows whose time no timestamp can hold to ``<base>-impossible-times`` and returns the others."""
    typed.where(~clocks.is_possible_time()).write.mode("overwrite").parquet(base + "-impossible-times")
    return typed.where(clocks.is_possible_time())


def run_sensor_file_copy(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Copy the raw sensor lines unchanged into a text folder, replacing it, and return them."""
    lines = read_feed(spark, folder, "sensor_lines").select("line")
    write_text(lines, path, mode="overwrite")
    return lines


def sensor_file_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sensor feed, copied line for line; nothing parsed, trimmed or dropped."""
    return run_sensor_file_copy(spark, folder, scratch_path(spark, "sensor-copy"))


def run_rolling_stats_export(spark: SparkSession, folder: str, paths: dict[str, str],
                             modes: dict[str, str] | None = None) -> DataFrame:
    """Write running sum, min and max of the typed feed to three named targets from one result."""
    modes = modes or {}
    result = sensors.rolling_stats_export(spark, folder)
    columns = {"sum": "running_sum", "min": "running_min", "max": "running_max"}
    targets = {name: (("ts", "sensor_id", columns[name]), path, modes.get(name, "overwrite"))
               for name, path in paths.items()}
    return fan_out(result, targets, label="rolling-stats")


def rolling_stats_export(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum, min and max of the typed feed, exported to three folders from one result."""
    base = scratch_path(spark, "rolling-stats-export")
    return run_rolling_stats_export(spark, folder, {name: f"{base}/{name}" for name in ("sum", "min", "max")})


def _job_query(name: str):
    def query(spark: SparkSession, folder: str) -> DataFrame:
        return run_job(spark, name, folder, scratch_path(spark, name))
    query.__name__ = name
    query.__doc__ = f"Runs the {name.replace('_', ' ')} into a new folder and returns its result."
    return query


sensor_probe_extract_job = _job_query("sensor_probe_extract_job")
sensor_unit_conversion_job = _job_query("sensor_unit_conversion_job")
sensor_rolling_sum_job = _job_query("sensor_rolling_sum_job")
sensor_rolling_stats_fanout_job = _job_query("sensor_rolling_stats_fanout_job")
sensor_rolling_first_fanout_job = _job_query("sensor_rolling_first_fanout_job")
sensor_count_trigger_job = _job_query("sensor_count_trigger_job")
sensor_count_window_job = _job_query("sensor_count_window_job")
sensor_event_window_min_job = _job_query("sensor_event_window_min_job")
sensor_arrival_window_min_job = _job_query("sensor_arrival_window_min_job")
sensor_timer_average_job = _job_query("sensor_timer_average_job")
sensor_event_window_avg_job = _job_query("sensor_event_window_avg_job")
sensor_sliding_arrival_avg_job = _job_query("sensor_sliding_arrival_avg_job")
site_record_high_job = _job_query("site_record_high_job")
car_sliding_three_sum_job = _job_query("car_sliding_three_sum_job")
car_event_window_sum_job = _job_query("car_event_window_sum_job")
car_arrival_session_sum_job = _job_query("car_arrival_session_sum_job")
purchase_bulk_alert_job = _job_query("purchase_bulk_alert_job")


def run_bad_line_report(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Quarantine the bad lines of each feed under ``out_dir`` and count them by the first field that fails."""
    checked = []
    for feed, fmt in FORMATS.items():
        lines = read_feed(spark, folder, feed)
        parse_lines(lines, fmt).bad.write.mode("overwrite").parquet(f"{out_dir}/{feed}-quarantine")
        checked.append(lines.select(F.lit(feed).alias("feed"), "seq", first_bad_field(F.col("line"), fmt).alias("bad_field")))
    counts = reduce(DataFrame.unionByName, checked).groupBy("feed", "bad_field").agg(
        F.count("*").alias("bad_lines"), F.min("seq").alias("first_seq"))
    share = F.col("bad_lines") / F.sum("bad_lines").over(Window.partitionBy("feed"))
    return counts.withColumn("bad_share", share).where("bad_field IS NOT NULL") \
        .select("feed", "bad_field", "bad_lines", "bad_share", "first_seq")


def bad_line_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each raw feed are bad, by the first field that fails, and where the first one is."""
    return run_bad_line_report(spark, folder, scratch_path(spark, "bad-lines"))


def run_restatement(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Publish each probe's mean per 3 s window, then restate the windows that late readings change.

    ``<out_dir>/on-time`` holds the means as first published and
    ``<out_dir>/published`` the table with the restated means in their place.
    Returns the windows with late readings.
    """
    parsed = parse_feed(spark, folder, "sensor_lines")
    parsed.bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    typed = _set_aside_impossible_times(materialize(parsed.good, "restatement-typed"), f"{out_dir}/lines")
    flagged = clocks.flag_late(typed, sensors.WINDOW_S)
    windows = materialize(flagged.groupBy("sensor_id", "window_start_s").agg(
        F.count_if("late").alias("late_readings"), F.count_if(~F.col("late")).alias("on_time_readings"),
        F.avg(F.when(~F.col("late"), F.col("temperature"))).alias("on_time_avg"),
        F.avg("temperature").alias("restated_avg")).select(
        "sensor_id", F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + sensors.WINDOW_S).alias("window_end"),
        "late_readings", "on_time_readings", "on_time_avg", "restated_avg"), "restatement-windows")
    place = ["sensor_id", "window_start", "window_end"]
    windows.where("on_time_readings > 0").select(*place, F.col("on_time_avg").alias("avg_temperature")) \
        .write.mode("overwrite").parquet(f"{out_dir}/on-time")
    # Without late readings the two means are the same.
    windows.select(*place, F.col("restated_avg").alias("avg_temperature")) \
        .write.mode("overwrite").parquet(f"{out_dir}/published")
    return windows.where("late_readings > 0").select(*place, "late_readings", "on_time_avg", "restated_avg")


def late_reading_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 3 s windows whose published mean changes through late readings, before and after."""
    return run_restatement(spark, folder, scratch_path(spark, "restatement"))


def run_basket_pairs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Quarantine the bad scans and count, for every two products, the purchases that hold both.

    ``lift`` is how many times more often that happens than if products were bought independently.
    """
    typed, bad = ingest_lines(read_feed(spark, folder, "scan_lines"), SCAN_LINE, f"{out_dir}/scans")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    purchase = ["ts_ms", "customer_id"]
    items = materialize(typed.select(*purchase, "product_id").distinct(), "basket-items")
    products = materialize(items.groupBy("product_id").agg(F.count("*").alias("purchases")), "product-purchases")
    of = lambda side: products.select(F.col("product_id").alias(f"product_{side}"), F.col("purchases").alias(f"purchases_{side}"))
    pairs = items.withColumnRenamed("product_id", "product_a").join(items.withColumnRenamed("product_id", "product_b"), purchase) \
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("purchases_both"))
    total = items.select(purchase).distinct().count()
    lift = F.col("purchases_both") * F.lit(float(total)) / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "purchases_both", "purchases_a", "purchases_b", lift.alias("lift"))


def basket_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every two products bought together, how often, and how far that is from chance."""
    return run_basket_pairs(spark, folder, scratch_path(spark, "basket-pairs"))
