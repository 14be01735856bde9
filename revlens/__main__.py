"""Run one job from the command line and store its result.

    python -m revlens list
    python -m revlens sales_summary <tables folder> <output folder> [--format parquet|csv] [--show N] [--ui]
    python -m revlens stream_extract_to_topic <tables folder> <output folder> --servers broker:9092 \\
        --set source_topic=fragments --set topic=reviews --state <folder>

The tables folder holds one ``<name>.parquet`` per table; for the ``csv_*``
jobs it is the folder of exported CSV files instead. Spark settings come
from the usual places (``spark-submit --conf``, ``spark-defaults.conf``); set
``spark.checkpoint.dir`` to shared storage on a cluster.

``--set`` gives a job's own settings, such as its topics. Jobs on topics read the stored
``messages`` table unless ``--servers`` names a broker. A stream started again with the same
``--state`` folder goes on where it stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from revlens.operators import complaints, extract, insights, messages, model, pages, quality, reviews, walk
from revlens.plans import crawl, current, dashboard, store
from revlens.sources import csv_files
from revlens.streaming import jobs, topics

JOBS = {
    # extraction from stored pages
    "crawl_to_review_table": crawl.crawl_to_review_table,
    "extract_reviews": extract.extract_reviews,
    "extract_reviews_drop_last_page": extract.extract_reviews_drop_last_page,
    "extraction_errors": extract.extraction_errors,
    "attach_product": extract.attach_product,
    "pagination_walk": walk.pagination_walk,
    "pagination_coverage": walk.pagination_coverage,
    "product_details": pages.product_details,
    "listing_details": pages.listing_details,
    "page_lookup": pages.page_lookup,
    "normalize_target_urls": pages.normalize_target_urls,
    "assemble_records": pages.assemble_records,
    "current_review_table": current.current_review_table,
    # storage
    "review_table_to_csv": store.review_table_to_csv,
    "csv_sink": store.csv_sink,
    "single_file_export": store.single_file_export,
    "type_review_records": reviews.type_review_records,
    # exported CSV folders (the folder argument is the export folder)
    "csv_scan": csv_files.csv_scan,
    "csv_scan_typed": csv_files.csv_scan_typed,
    "csv_skip_bad_lines": csv_files.csv_skip_bad_lines,
    "csv_discovery": csv_files.csv_discovery_files,
    # dashboard
    "sales_summary": reviews.sales_summary,
    "dashboard_all_selections": reviews.dashboard_all_selections,
    "crawl_export_dashboard": dashboard.crawl_export_dashboard,
    "facet_filter": reviews.facet_filter,
    "facet_values": reviews.facet_values,
    "facet_value_counts": reviews.facet_value_counts,
    "kpis_by_product": reviews.kpis_by_product,
    "sales_by_product_facet": reviews.sales_by_product_facet,
    "country_sales_sorted": reviews.country_sales_sorted,
    # quality and insights
    "invalid_review_records": quality.invalid_review_records,
    "repeated_review_records": quality.repeated_review_records,
    "approx_distinct_texts_by_product": quality.approx_distinct_texts_by_product,
    "approx_price_percentiles": quality.approx_price_percentiles,
    "approx_facet_cardinalities": quality.approx_facet_cardinalities,
    "stars_from_text": model.stars_from_text,
    "complaint_words_by_product": complaints.complaint_words_by_product,
    "price_history_by_product": insights.price_history_by_product,
    "review_volume_by_month": insights.review_volume_by_month,
    "shared_review_texts": insights.shared_review_texts,
    "country_rating_mix": insights.country_rating_mix,
    "crawl_freshness": insights.crawl_freshness,
    # messages
    "records_to_table": messages.records_to_table,
    "undecodable_messages": messages.undecodable_messages,
    "topic_partition_stats": messages.topic_partition_stats,
    "stream_records_to_table": jobs.stream_records_to_table,
    "stream_sales_by_country": jobs.stream_sales_by_country,
    "stream_kpis": jobs.stream_kpis,
    "stream_hourly_review_counts": jobs.stream_hourly_review_counts,
    "stream_dedup_messages": jobs.stream_dedup_messages,
    "consume_topic_to_console": jobs.consume_topic_to_console,
    "topic_subscribe": jobs.topic_subscribe,
    "publish_reviews_to_topic": jobs.publish_reviews_to_topic,
    "stream_extract_to_topic": jobs.stream_extract_to_topic,
}


def job_settings(job: Callable, assigned: list[str], servers: str | None, state: str | None) -> dict:
    """Keyword arguments of ``job`` from the command line; ValueError for those it does not take."""
    wanted = dict(pair.split("=", 1) if "=" in pair else (pair, None) for pair in assigned)
    if servers:
        wanted["transport"] = topics.kafka(servers)
    if state:
        wanted["run"] = jobs.StreamRun.at(state)
    known = list(inspect.signature(job).parameters)[2:]
    wrong = [name for name, value in wanted.items() if name not in known or value is None]
    if wrong:
        raise ValueError(f"settings that the job does not take, or without a value: {', '.join(wrong)}; it takes: {', '.join(known) or 'none'}")
    return wanted


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revlens", description="Run a revlens job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, such as topic=reviews")
    parser.add_argument("--servers", help="address of the message broker to read from and publish to")
    parser.add_argument("--state", help="folder that keeps a stream's progress and output")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(JOBS))}")
    try:
        settings = job_settings(JOBS[args.job], args.set, args.servers, args.state)
    except ValueError as exc:
        parser.error(str(exc))
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"revlens-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables, **settings)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).option("escape", '"').csv(args.output)
    else:
        writer.parquet(args.output)
    if args.show:
        spark.read.format(args.format).option("header", True).load(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
