"""Jobs over the click stream and raw click files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import lateness, rolling, timers, windows
from eventlens.operators.aggregates import clicks_per_user, views_by_folded_url
from eventlens.operators.blocks import rapid_blocks
from eventlens.operators.changelog import count_changelog
from eventlens.operators.joins import join_feeds, reconcile_feeds
from eventlens.operators.journeys import funnel, page_moves, retention, visits
from eventlens.operators.overlap import also_viewed
from eventlens.operators.pairing import pair_in_order
from eventlens.operators.transforms import click_records, merged_clicks, reading_records
from eventlens.session import materialize, new_work_path
from eventlens.sinks.files import publish, read_published
from eventlens.sources.ingest import (classified_rows, failed_clicks, failures_per_hour,
                                      ingest_click_lines, register_click_table, scan_click_csv)
from eventlens.sources.tables import REPLAY_BYTES, read_table, stream_stored_table
from eventlens.streaming import runner


def page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "page_views")


def csv_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks from the headerless CSV file (valid records only)."""
    return scan_click_csv(read_table(spark, base_dir, "click_csv_lines")).valid


def ingest_click_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed page views parsed from space-separated click lines."""
    return ingest_click_lines(read_table(spark, base_dir, "click_lines")).valid


def quarantine_report_job(spark: SparkSession, base_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Store every click line and CSV record that fails to parse, and count them per hour."""
    path = out_path or new_work_path(spark, "click-quarantine")
    publish(failed_clicks(read_table(spark, base_dir, "click_lines"),
                          read_table(spark, base_dir, "click_csv_lines")), path)
    return failures_per_hour(read_published(spark, path))


def click_table_job(spark: SparkSession, base_dir: str, name: str = "clickTable") -> DataFrame:
    """Declare the CSV click table under ``name`` and query it with SQL."""
    register_click_table(csv_clicks(spark, base_dir), name)
    return spark.sql(f"SELECT seq, user_id, url, ts_ms, event_time FROM {name}")


def replay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored click stream, every row once with all columns."""
    return page_views(spark, base_dir).select("seq", "user_id", "url", "ts_ms")


def streamed_replay_job(spark: SparkSession, base_dir: str,
                        max_bytes_per_trigger: int = REPLAY_BYTES) -> DataFrame:
    """The stored click stream replayed through a streaming query, every row once.

    Each micro-batch reads about ``max_bytes_per_trigger`` and is stored
    under its batch id; the result is the union of the stored batches.
    """
    stream = stream_stored_table(spark, base_dir, "page_views", max_bytes_per_trigger=max_bytes_per_trigger)
    out, _ = runner.run_to_end(stream.select("seq", "user_id", "url", "ts_ms"))
    return runner.read_appended(spark, out)


def text_record_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and page views as their fixed text records."""
    readings = read_table(spark, base_dir, "sensor_readings")
    return reading_records(readings).unionByName(click_records(page_views(spark, base_dir)))


def view_query_job(spark: SparkSession, base_dir: str, user: str = "guest",
                   name: str = "clickTable") -> DataFrame:
    """All clicks and one user's clicks, both through SQL on a registered view."""
    page_views(spark, base_dir).createOrReplaceTempView(name)
    every = spark.sql(f"SELECT 'all' AS query, seq, user_id, url, ts_ms FROM {name}")
    one = spark.sql(f"SELECT 'user' AS query, seq, user_id, url, ts_ms FROM {name} "
                    f"WHERE user_id = :user", args={"user": user})
    return every.unionByName(one)


def user_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks_per_user(page_views(spark, base_dir))


def changelog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_changelog(page_views(spark, base_dir))


def csv_changelog_job(spark: SparkSession, base_dir: str, name: str = "clickTable") -> DataFrame:
    """Declare the CSV table, count urls per user in SQL order, emit changes."""
    register_click_table(csv_clicks(spark, base_dir), name)
    return count_changelog(spark.table(name))


def sql_window_job(spark: SparkSession, base_dir: str, size: str = "10 seconds",
                   name: str = "clickTable") -> DataFrame:
    """URL count per user per tumbling window of event time, in SQL."""
    register_click_table(csv_clicks(spark, base_dir), name)
    return spark.sql(
        f"SELECT user_id, window.start AS window_start, window.end AS window_end, "
        f"count(url) AS total, count(*) AS views FROM {name} "
        f"GROUP BY user_id, window(event_time, '{size}')")


def every_n_job(spark: SparkSession, base_dir: str, n: int = 5, reset: bool = False
                ) -> DataFrame:
    return rolling.every_n_avg(page_views(spark, base_dir), n, reset)


def periodic_job(spark: SparkSession, base_dir: str, period_ms: int = 10000) -> DataFrame:
    return timers.periodic_counts(page_views(spark, base_dir), period_ms)


def url_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views with a url, the input of per-url windows."""
    return page_views(spark, base_dir).where(F.col("url").isNotNull())


def tumble_url_job(spark: SparkSession, base_dir: str, size_ms: int = 10000) -> DataFrame:
    return windows.tumble_count(url_clicks(spark, base_dir), ["url"], size_ms, count_name="views")


def timer_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tumble_url_job(spark, base_dir, 1000)


def slide_uv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.slide_unique(page_views(spark, base_dir), 10000, 2000)


def slide_pv_uv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.slide_views_per_visitor(page_views(spark, base_dir), 10000, 2000)


def slide_uv_estimate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.slide_unique_estimate(page_views(spark, base_dir), 10000, 2000)


def top_n_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return windows.top_n_per_window(page_views(spark, base_dir), 10000, 5000, 2)


def traffic_summary_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One dashboard row per 10 s window, written to ``out_path`` in place of the earlier summary."""
    summary = windows.traffic_summary(page_views(spark, base_dir), 10000)
    return read_published(spark, publish(summary, out_path or new_work_path(spark, "traffic-summary")))


def classified_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks with a url, classified on time / late / dropped."""
    return lateness.classify_lateness(url_clicks(spark, base_dir), 10000, 2000, 60000)


def late_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.late_window_updates(classified_clicks(spark, base_dir))


def late_side_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.dropped_rows(classified_clicks(spark, base_dir)).select(
        "seq", "user_id", "url", "ts_ms")


def late_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lateness.lateness_audit(classified_clicks(spark, base_dir))


def closed_windows_job(spark: SparkSession, base_dir: str, delay_ms: int = 2000) -> DataFrame:
    return lateness.closed_window_counts(url_clicks(spark, base_dir), 10000, delay_ms)


def click_file_windows_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole late-data job from raw click text: parse, classify, fire windows.

    Under ``out_path`` it writes ``windows``, the lines that do not parse as ``quarantine``,
    and the rows whose window had expired as ``expired``.  The text is parsed once.
    """
    path = out_path or new_work_path(spark, "click-windows")
    rows = materialize(classified_rows(ingest_click_lines(read_table(spark, base_dir, "click_lines"))), "click-rows")
    publish(rows.where("status = 'quarantine'").select("seq", "line", "reason"), f"{path}/quarantine")
    clicks = rows.where("status = 'valid'").select("seq", "user_id", "url", "ts_ms")
    classified = materialize(lateness.classify_lateness(clicks, 10000, 2000, 60000), "classified-clicks")
    publish(lateness.dropped_rows(classified).select("seq", "user_id", "url", "ts_ms"), f"{path}/expired")
    return read_published(spark, publish(lateness.late_window_updates(classified), f"{path}/windows"))


def click_file_dropped_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output of the raw-click job: parsed rows whose window expired."""
    clicks = ingest_click_file(spark, base_dir)
    classified = lateness.classify_lateness(clicks, 10000, 2000, 60000)
    return lateness.dropped_rows(classified).select("seq", "user_id", "url", "ts_ms")


def join_feeds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return join_feeds(read_table(spark, base_dir, "left_feed"),
                      read_table(spark, base_dir, "right_feed"))


def folded_url_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much spelling variants split the views of each url."""
    return views_by_folded_url(page_views(spark, base_dir))


def reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which keys arrived on both feeds, which on one only, and how long the second side took."""
    return reconcile_feeds(read_table(spark, base_dir, "left_feed"), read_table(spark, base_dir, "right_feed"))


def order_payment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the left feed with their payments of the right feed, and those left open."""
    return pair_in_order(read_table(spark, base_dir, "left_feed"), read_table(spark, base_dir, "right_feed"))


def rapid_blocks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When visitors who load pages faster than people do would be blocked, and how many views that saves."""
    return rapid_blocks(page_views(spark, base_dir))


def also_viewed_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Recommendations for the product pages, written to ``out_path`` in place of the earlier ones."""
    return read_published(spark, publish(also_viewed(page_views(spark, base_dir)), out_path or new_work_path(spark, "also-viewed")))


def funnel_job(spark: SparkSession, base_dir: str, pages: tuple[str, ...] = ("./home", "./prod", "./cart", "./pay")) -> DataFrame:
    """How many visitors get from the home page over a product and the cart to payment."""
    return funnel(page_views(spark, base_dir), pages)


def page_flow_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves from page to page within visits, with entries and exits."""
    return page_moves(page_views(spark, base_dir))


def click_history_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """One clean table of all click events of the stream, the click lines and the CSV file.

    The history is written to ``<out_path>/history``, in place of an earlier one, and the
    lines that fail to parse to ``<out_path>/quarantine``.
    """
    path = out_path or new_work_path(spark, "click-history")
    lines, csv_lines = (read_table(spark, base_dir, name) for name in ("click_lines", "click_csv_lines"))
    publish(failed_clicks(lines, csv_lines), f"{path}/quarantine")
    history = merged_clicks({"from_stream": page_views(spark, base_dir), "from_lines": ingest_click_lines(lines).valid,
                             "from_csv": scan_click_csv(csv_lines).valid})
    return read_published(spark, publish(history, f"{path}/history"))


def retention_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the visitors first seen in an hour come back in each later hour."""
    return retention(page_views(spark, base_dir))


def write_visits(rows: DataFrame, path: str) -> DataFrame:
    """Bring the table ``<path>/visits`` up to date with all classified click lines stored so far, and return it.

    Lines that do not parse go to ``<path>/quarantine``.  Both tables replace their earlier
    ones, so a late click can lengthen a visit or join two.
    """
    publish(rows.where("status = 'quarantine'").select("seq", "line", "reason"), f"{path}/quarantine")
    found = visits(rows.where("status = 'valid'").select("seq", "user_id", "url", "ts_ms"))
    return read_published(rows.sparkSession, publish(found, f"{path}/visits"))


def visit_history_job(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Visits with entry and exit page, length and payment, from raw click lines."""
    rows = materialize(classified_rows(ingest_click_lines(read_table(spark, base_dir, "click_lines"))), "click-rows")
    return write_visits(rows, out_path or new_work_path(spark, "visit-history"))
