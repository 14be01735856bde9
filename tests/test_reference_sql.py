"""Queries over messages, topics and CSV round trips against their reference SQL."""

from __future__ import annotations

import pytest

from revlens.operators import extract, walk
from revlens.operators import messages as ms
from revlens.operators import pages as pg
from revlens.plans import crawl, dashboard, store
from revlens.streaming import jobs
from tests.oracle import assert_same

CASES = [
    ("records_to_table", ms.records_to_table, ms.RECORDS_TO_TABLE_SQL),
    ("strip_currency", ms.strip_currency, ms.STRIP_CURRENCY_SQL),
    ("strip_title_suffix", ms.strip_title_suffix, ms.STRIP_TITLE_SUFFIX_SQL),
    ("normalize_date", ms.normalize_date, ms.NORMALIZE_DATE_SQL),
    ("undecodable_messages", ms.undecodable_messages, ms.UNDECODABLE_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd", "sf_tiny"])
def test_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)


STREAM_CASES = [
    ("topic_subscribe", jobs.topic_subscribe, jobs.TOPIC_SUBSCRIBE_SQL),
    ("consume_topic_to_console", lambda s, b: jobs.consume_topic_to_console(s, b, emit=False),
     jobs.CONSUME_TOPIC_TO_CONSOLE_SQL),
    ("topic_publish", jobs.topic_publish, jobs.TOPIC_PUBLISH_SQL),
    ("publish_reviews_to_topic", jobs.publish_reviews_to_topic, jobs.PUBLISH_REVIEWS_TO_TOPIC_SQL),
    ("stream_records_to_table", jobs.stream_records_to_table, jobs.STREAM_RECORDS_TO_TABLE_SQL),
    ("stream_sales_by_country", jobs.stream_sales_by_country, jobs.STREAM_SALES_BY_COUNTRY_SQL),
    ("stream_hourly_review_counts", jobs.stream_hourly_review_counts, jobs.STREAM_HOURLY_REVIEW_COUNTS_SQL),
    ("stream_dedup_messages", jobs.stream_dedup_messages, jobs.STREAM_DEDUP_MESSAGES_SQL),
    ("csv_sink", store.csv_sink, store.CSV_SINK_SQL),
    ("review_table_to_csv", store.review_table_to_csv, store.REVIEW_TABLE_TO_CSV_SQL),
    ("single_file_export", store.single_file_export, store.SINGLE_FILE_EXPORT_SQL),
    ("normalize_target_urls", pg.normalize_target_urls, pg.NORMALIZE_TARGET_URLS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd", "sf_tiny"])
def test_job_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)


MORE_CASES = [
    ("stream_kpis", jobs.stream_kpis, jobs.STREAM_KPIS_SQL),
    ("stream_fragments_to_reviews", jobs.stream_fragments_to_reviews, jobs.STREAM_FRAGMENTS_TO_REVIEWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", MORE_CASES, ids=[c[0] for c in MORE_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd", "sf_tiny"])
def test_more_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)


PAGE_CASES = [
    ("review_count", pg.review_count, pg.REVIEW_COUNT_SQL),
    ("page_count", pg.page_count, pg.PAGE_COUNT_SQL),
    ("all_reviews_link", pg.all_reviews_link, pg.ALL_REVIEWS_LINK_SQL),
    ("next_page_link", pg.next_page_link, pg.NEXT_PAGE_LINK_SQL),
    ("product_title", pg.product_title, pg.PRODUCT_TITLE_SQL),
    ("product_price", pg.product_price, pg.PRODUCT_PRICE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", PAGE_CASES, ids=[c[0] for c in PAGE_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd", "sf_tiny"])
def test_page_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)


BLOCK_CASES = [
    ("review_blocks", pg.review_blocks, pg.REVIEW_BLOCKS_SQL),
    ("review_text", pg.review_text, pg.REVIEW_TEXT_SQL),
    ("review_stars", pg.review_stars, pg.REVIEW_STARS_SQL),
    ("review_country", pg.review_country, pg.REVIEW_COUNTRY_SQL),
    ("review_date", pg.review_date, pg.REVIEW_DATE_SQL),
    ("review_size", pg.review_size, pg.REVIEW_SIZE_SQL),
    ("review_colour", pg.review_colour, pg.REVIEW_COLOUR_SQL),
    ("assemble_records", pg.assemble_records, pg.ASSEMBLE_RECORDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", BLOCK_CASES, ids=[c[0] for c in BLOCK_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd", "sf_tiny"])
def test_block_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)


WALK_CASES = [
    ("pagination_walk", walk.pagination_walk, walk.PAGINATION_WALK_SQL),
    ("pagination_coverage", walk.pagination_coverage, extract.PAGINATION_COVERAGE_SQL),
    ("extract_reviews", extract.extract_reviews, extract.EXTRACT_REVIEWS_SQL),
    ("extract_reviews_drop_last_page", extract.extract_reviews_drop_last_page,
     extract.EXTRACT_REVIEWS_DROP_LAST_PAGE_SQL),
    ("attach_product", extract.attach_product, extract.ATTACH_PRODUCT_SQL),
    ("product_details", pg.product_details, extract.PRODUCT_DETAILS_SQL),
    ("listing_details", pg.listing_details, extract.LISTING_DETAILS_SQL),
    ("crawl_to_review_table", crawl.crawl_to_review_table, crawl.CRAWL_TO_REVIEW_TABLE_SQL),
    ("extraction_errors", extract.extraction_errors, extract.EXTRACTION_ERRORS_SQL),
    ("crawl_export_dashboard", dashboard.crawl_export_dashboard, dashboard.CRAWL_EXPORT_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,fn,sql", WALK_CASES, ids=[c[0] for c in WALK_CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_walk_reference_sql(spark, request, which, name, fn, sql):
    base = request.getfixturevalue(which)
    assert_same(fn(spark, base), base, sql)
