"""Reference SQL for the named queries whose result is fully determined, written for DuckDB over
the tables registered as views under their own names.  Tests compare each query with it."""

from __future__ import annotations

from kicksnap.plans import assortment_queries as ASQ
from kicksnap.plans import listing_queries as LQ
from kicksnap.plans import price_queries as PQ
from kicksnap.plans import publishing as PUB
from kicksnap.plans import size_queries as SQ
from kicksnap.plans import stock_queries as STK
from kicksnap.plans import table_queries as TQ


def reference_sql() -> dict[str, str]:
    return {
        "raw_scan": LQ.RAW_ROWS_SQL,
        "ingest_raw_scrapes": LQ.RAW_ROWS_SQL,
        "clean_listing": LQ.CLEANED_LISTINGS_SQL,
        "date_parts": LQ.SCRAPE_DATE_PARTS_SQL,
        "snapshot_key": LQ.SNAPSHOT_KEYS_SQL,
        "resolve_brand": LQ.RESOLVED_BRANDS_SQL,
        "parse_gender": LQ.GENDER_LISTS_SQL,
        "collapse_gender": LQ.COLLAPSED_GENDERS_SQL,
        "shoe_category": LQ.SHOE_CATEGORIES_SQL,
        "size_group": LQ.SIZE_GROUPS_SQL,
        "fill_gender": LQ.FINAL_GENDERS_SQL,
        "filter_priced": LQ.PRICED_SCRAPES_SQL,
        "future_dated_scrapes": LQ.FUTURE_DATED_SCRAPES_SQL,
        "latest_per_day": LQ.LATEST_SCRAPE_PER_DAY_SQL,
        "priced_product_days": LQ.PRICED_PRODUCT_DAYS_SQL,
        "product_day_attributes": LQ.PRODUCT_DAY_ATTRIBUTES_SQL,
        "parse_extra": LQ.PARSED_EXTRA_SQL,
        "size_source": LQ.SIZE_CONTAINERS_SQL,
        "explode_sizes": LQ.SIZE_ENTRIES_SQL,
        "size_label": LQ.SIZE_LABELS_SQL,
        "kids_token": LQ.KIDS_TOKENS_SQL,
        "unit_flags": LQ.UNIT_FLAGS_SQL,
        "size_number": LQ.SIZE_NUMBERS_SQL,
        "size_system": LQ.SIZE_SYSTEMS_SQL,
        "size_operands": LQ.SIZE_OPERANDS_SQL,
        "format_us_size": LQ.US_LABEL_SIZES_SQL,
        "load_size_chart": SQ.CHART_SQL,
        "preferred_chart_rows": SQ.PREFERRED_CHART_ROWS_SQL,
        "convert_exact": SQ.EXACT_CHART_MATCHES_SQL,
        "convert_tolerance": SQ.CENTIMETRE_BAND_MATCHES_SQL,
        "convert_bare_number": SQ.BARE_NUMBER_MATCHES_SQL,
        "convert_size_labels": SQ.CONVERTED_SIZE_LABELS_SQL,
        "unconverted_sizes": SQ.UNCONVERTED_SIZE_LABELS_SQL,
        "price_history": PQ.PRICE_HISTORY_SQL,
        "size_availability": STK.SIZE_AVAILABILITY_SQL,
        "assortment_changes": ASQ.LISTING_CHANGES_SQL,
        "ids_shared_by_brands": ASQ.SHARED_IDS_SQL,
        "publish_checked_fact": PUB.BROKEN_TESTS_SQL,
        "dedup_staging": TQ.STAGING_ONE_PER_DWID_SQL,
        "latest_product_state": TQ.LATEST_STATE_PER_BRAND_AND_ID_SQL,
        "dedup_fact": TQ.FACT_ONE_PER_KEY_SQL,
        "daily_fact": TQ.FACT_FROM_STAGING_SQL,
        "project_fact": TQ.FACT_PROJECTION_SQL,
        "slice_day": TQ.STAGING_DAY_SLICE_SQL,
        "write_full": TQ.FACT_REWRITTEN_SQL,
        "high_water_mark": TQ.STAGING_MARK_SQL,
        "fact_backfill_day": TQ.FACT_AFTER_DAY_BACKFILL_SQL,
        "fact_merge_all_days": TQ.FACT_AFTER_FULL_MERGE_SQL,
        "restart_after_failure": TQ.FACT_AFTER_RECOVERY_SQL,
        "check_not_null": TQ.NULL_COUNTS_SQL,
        "check_unique": TQ.REPEATED_DWIDS_SQL,
        "quality_report": TQ.QUALITY_REPORT_SQL,
        "export_day": TQ.RESOLVED_EXPORT_CALLS_SQL,
        "export_day_rows": TQ.EXPORTED_DAY_ROWS_SQL,
        "export_all_requests": TQ.ROWS_PER_EXPORT_CALL_SQL,
        "mark_after_full_build": TQ.MARK_AFTER_FULL_BUILD_SQL,
        "new_product_day_keys": TQ.NEW_PRODUCT_DAY_KEYS_SQL,
        "late_rows_dropped": TQ.LATE_PRODUCT_DAYS_SQL,
        "only_new_days": TQ.NEW_DAY_SCRAPES_SQL,
    }
