"""Streaming queries: each reads a feed table as a stream and returns the output so far.

Every query takes an optional ``job`` folder for its checkpoint, state and
outputs. With the same folder, a later call goes on where the last one stopped
and reads only what has arrived since. Without it, a new folder under
``spark.checkpoint.dir`` is used.

State is carried from one micro-batch to the next as tables
(:mod:`tidemark.streaming.carried`, :mod:`tidemark.streaming.event_time`,
:mod:`tidemark.streaming.arrivals`), so a hot key is split across tasks. Windows
and sessions on arrival time count every row, however far arrival steps back. Those
still open are returned as if the input ended there; ``close=False`` leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import tokens
from tidemark.operators.ingest import SCAN_LINE, SENSOR_LINE
from tidemark.operators.rows import filter_at_least
from tidemark.plans import purchases
from tidemark.plans import udfs as user_code
from tidemark.session import scratch_path
from tidemark.streaming import batches, carried, event_time, fleet, user_functions
from tidemark.streaming.arrivals import Windows, update_windows, window_results
from tidemark.streaming.sources import read_feed_stream, read_text_stream

CAR_SESSIONS = Windows(["car_id"], {"value_sum": ("sum", "value")}, gap="2 seconds", carry="first")
PURCHASE_SESSIONS = Windows(purchases.PURCHASE_KEY, {"quantity": ("rows", None)}, gap=purchases.SESSION_GAP)
PROBE_MEANS = Windows(["sensor_id"], {"avg_temperature": ("avg", "temperature")}, size="3 seconds", slide="1 second", carry="last")
WORD_COUNTS = Windows(["word"], {"count": ("rows", None)}, size="5 seconds")


def _run_windows(spark: SparkSession, label: str, rows: DataFrame, windows: Windows, job: str | None, close: bool) -> DataFrame:
    job = job or scratch_path(spark, label)
    update_windows(rows, job, windows).awaitTermination()
    return window_results(spark, job, windows, still_open=close)


def _run_carried(spark: SparkSession, label: str, folder: str, start, columns: list[str], job: str | None) -> DataFrame:
    job = job or scratch_path(spark, label)
    src = read_feed_stream(spark, folder, "sensor_readings")
    start(src, f"{job}/output", f"{job}/state", f"{job}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{job}/output").select(*columns)


def stream_rolling_sum_last(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Running sum per probe on a stream; state carried as a table so hot probes split across tasks."""
    return _run_carried(spark, "stream-rolling-sum", folder, carried.rolling_sum_batches,
                        ["seq", "sensor_id", "ts", "running_sum"], job)


def stream_count_trigger_cumulative(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: every third reading's cumulative sum per probe."""
    return _run_carried(spark, "stream-count-trigger", folder, carried.count_trigger_batches,
                        ["sensor_id", "k", "ts", "total"], job)


def stream_count_window_tumbling(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: sums of each probe's disjoint runs of three readings."""
    return _run_carried(spark, "stream-count-window", folder, carried.count_window_batches,
                        ["sensor_id", "run", "ts", "total"], job)


def stream_timer_cumulative_avg(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: each probe's running mean when a timer 3 s after a reading fires."""
    job = job or scratch_path(spark, "stream-timer-avg")
    event_time.timer_means(read_feed_stream(spark, folder, "sensor_readings"), job).awaitTermination()
    return event_time.timer_results(spark, job)


def _event_windows(spark: SparkSession, folder: str, job: str | None) -> str:
    job = job or scratch_path(spark, "stream-event-min")
    event_time.window_minimums(read_feed_stream(spark, folder, "sensor_readings"), job).awaitTermination()
    return job


def stream_tumbling_event_min(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: minimum per probe per 3 s event-time window, without readings that came after it had closed."""
    return event_time.window_results(spark, _event_windows(spark, folder, job))


def stream_late_events_report(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: the readings that came after their 3 s window had closed; the minimums are written beside them."""
    return event_time.late_rows(spark, _event_windows(spark, folder, job))


def stream_sliding_arrival_avg(spark: SparkSession, folder: str, job: str | None = None, close: bool = True) -> DataFrame:
    """On a stream: mean per probe over 3 s arrival windows sliding by 1 s."""
    rows = read_feed_stream(spark, folder, "sensor_readings")
    return _run_windows(spark, "stream-sliding-avg", rows, PROBE_MEANS, job, close)


def stream_session_arrival_sum(spark: SparkSession, folder: str, job: str | None = None, close: bool = True) -> DataFrame:
    """On a stream: speed sum per car per arrival session."""
    return _run_windows(spark, "stream-car-sessions", read_feed_stream(spark, folder, "car_readings"), CAR_SESSIONS, job, close)


def stream_purchase_bulk_alert(spark: SparkSession, folder: str, job: str | None = None, close: bool = True) -> DataFrame:
    """On a stream: purchase sessions of ten or more units."""
    sessions = _run_windows(spark, "stream-bulk-alert", read_feed_stream(spark, folder, "scans"), PURCHASE_SESSIONS, job, close)
    return filter_at_least(sessions, "quantity", purchases.BULK_THRESHOLD)


def _words(lines: DataFrame) -> DataFrame:
    return lines.select("arrival_time", F.explode(tokens("line")).alias("word"))


def streaming_word_count_job(spark: SparkSession, folder: str, job: str | None = None, close: bool = True) -> DataFrame:
    """On a stream: occurrences of each word per 5 s arrival window."""
    words = _words(read_feed_stream(spark, folder, "text_lines"))
    return _run_windows(spark, "stream-word-count", words, WORD_COUNTS, job, close)


def run_text_word_count(spark: SparkSession, landing: str, root: str, close: bool = False) -> DataFrame:
    """Word counts per 5 s of arrival over a folder of arriving text files.

    Each call processes the files that have arrived since the last one
    (state and progress live under ``root``) and returns the windows that have
    closed, with ``close=True`` also those still open.
    """
    return _run_windows(spark, "text-word-count", _words(read_text_stream(spark, landing)), WORD_COUNTS, root, close)


def start_text_word_count(spark: SparkSession, landing: str, root: str, every: str = "10 seconds"):
    """The word count over arriving text files as a continuous query; returns the running query."""
    return update_windows(_words(read_text_stream(spark, landing)), root, WORD_COUNTS, available_now=False, every=every)


def stream_text_file_word_count(spark: SparkSession, folder: str, job: str | None = None, close: bool = True) -> DataFrame:
    """On a stream of text files: occurrences of each word per 5 s of the files' modification times."""
    # A final line ending ends the last line and starts no other.
    whole = F.regexp_replace("content", r"\r?\n\z", "")
    lines = F.when(F.col("content") != "", F.split(whole, r"\r?\n"))
    rows = read_feed_stream(spark, folder, "text_files").select(
        F.col("modified_time").alias("arrival_time"), F.explode(lines).alias("line"))
    return _run_windows(spark, "stream-file-words", _words(rows), WORD_COUNTS, job, close)


def stream_sensor_rolling_stats_job(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream of raw lines: each probe's running sum, minimum and maximum, appended to three outputs."""
    job = job or scratch_path(spark, "stream-rolling-stats")
    stats = ["running_sum", "running_min", "running_max"]

    def emit(done: DataFrame) -> dict[str, DataFrame]:
        rows = done.select("seq", "sensor_id", "ts", F.col("_first_time").alias("first_ts"), *stats)
        return {"rows": rows} | {s.removeprefix("running_"): rows.drop(*(o for o in stats if o != s)) for s in stats}

    carried.line_job_batches(read_feed_stream(spark, folder, "sensor_lines"), SENSOR_LINE, job, "sensor_id",
                             "temperature", "ts", emit).awaitTermination()
    return spark.read.parquet(f"{job}/rows").drop("batch_id")


def stream_tenth_unit_alert_job(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream of raw scans: an alert at every tenth unit of one product in one purchase."""
    job = job or scratch_path(spark, "stream-tenth-unit")

    def emit(done: DataFrame) -> dict[str, DataFrame]:
        return {"alerts": done.where(F.col("_rows") % purchases.BULK_THRESHOLD == 0).select(
            "seq", "arrival_time", *purchases.PURCHASE_KEY, F.col("_rows").alias("units"),
            F.col("_first_time").alias("first_seq"))}

    carried.line_job_batches(read_feed_stream(spark, folder, "scan_lines"), SCAN_LINE, job, purchases.PURCHASE_KEY,
                             "product_id", "seq", emit).awaitTermination()
    return spark.read.parquet(f"{job}/alerts").drop("batch_id")


def stream_ingest_sensor_lines(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: sensor lines into a typed table and a quarantine, exactly once."""
    job = job or scratch_path(spark, "stream-ingest")
    typed, quarantine = f"{job}/typed", f"{job}/quarantine"
    src = read_feed_stream(spark, folder, "sensor_lines")
    batches.ingest_stream(src, SENSOR_LINE, typed, quarantine, f"{job}/checkpoint").awaitTermination()
    return spark.read.parquet(typed).select("seq", "arrival_time", "ts", "sensor_id", "temperature")


def stream_count_window_sliding_all(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: the unkeyed three-reading speed sum after each car reading."""
    job = job or scratch_path(spark, "stream-sliding-all")
    out, saved = f"{job}/output", f"{job}/state"
    src = read_feed_stream(spark, folder, "car_readings")
    batches.sliding_all_stream(src, "value", out, saved, f"{job}/checkpoint").awaitTermination()
    return spark.read.parquet(out).select("seq", "ts", "car_id", "value_sum")


def stream_udaf_reduce(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: each probe's smoothed temperature after every reading, by a user reducer that needs arrival order."""
    job = job or scratch_path(spark, "stream-fold")
    user_functions.fold_stream(read_feed_stream(spark, folder, "sensor_readings"), job, "sensor_id", user_code.smooth_reading,
                               ["ts", "sensor_id", "temperature"]).awaitTermination()
    return spark.read.parquet(f"{job}/folded").select("seq", "sensor_id", "ts", F.col("temperature").alias("smoothed"))


def stream_udaf_aggregate(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: mean per probe per 3 s event-time window, by a user aggregate."""
    job = job or scratch_path(spark, "stream-aggregate")
    mean = user_code.MeanAggregate()
    user_functions.aggregate_stream(read_feed_stream(spark, folder, "sensor_readings"), job, "sensor_id", "temperature", mean,
                                    user_code.READING_MEAN).awaitTermination()
    return user_functions.aggregate_results(spark, job, "sensor_id", mean, user_code.READING_MEAN)


def stream_udf_window_apply(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream: units per purchase session, counted by a user function that gets each whole session when it closes."""
    job = job or scratch_path(spark, "stream-sessions")
    counter = user_functions.SessionFunction(purchases.PURCHASE_KEY, "arrival_time", 10.0, user_code.count_units, ["arrival_time"],
                                             user_code.PURCHASE_SESSION)
    counter.start(read_feed_stream(spark, folder, "scans"), job).awaitTermination()
    return counter.results(spark, job)


def stream_fleet_state_job(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream of raw lines: each car's latest reading, with the number of its readings and of late ones."""
    job = job or scratch_path(spark, "stream-fleet")
    fleet.keep_fleet_state(read_feed_stream(spark, folder, "car_lines"), job).awaitTermination()
    return fleet.fleet_state(spark, job)


def stream_silent_car_alert_job(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """On a stream of raw lines: cars that sent nothing for more than 2 minutes, since when, and when they were back."""
    job = job or scratch_path(spark, "stream-silent-cars")
    fleet.watch_silent_cars(read_feed_stream(spark, folder, "car_lines"), job).awaitTermination()
    return fleet.silent_cars(spark, job)
