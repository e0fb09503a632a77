"""Every batch plan against its DuckDB statement, on the small tables and on the odd
tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from shopstream.plans import alerts, dashboard, logs, orders, repairs, sales, streams

from oracle import diff, duckdb_rows

CASES = {
    "route_logs": (logs.route_logs, logs.ROUTE_LOGS_SQL),
    "log_rejects": (logs.log_rejects, logs.LOG_REJECTS_SQL),
    "startup_logs": (logs.startup_logs, logs.STARTUP_LOGS_SQL),
    "event_logs": (logs.event_logs, logs.EVENT_LOGS_SQL),
    "first_startups": (logs.first_startups, logs.FIRST_STARTUPS_SQL),
    "unseen_devices": (logs.unseen_devices, logs.UNSEEN_DEVICES_SQL),
    "dau_total": (logs.dau_total, logs.DAU_TOTAL_SQL),
    "dau_hourly": (logs.dau_hourly, logs.DAU_HOURLY_SQL),
    "new_devices": (logs.new_devices, logs.NEW_DEVICES_SQL),
    "device_retention": (logs.device_retention, logs.DEVICE_RETENTION_SQL),
    "order_status_timeline": (orders.order_status_timeline, orders.ORDER_STATUS_TIMELINE_SQL),
    "dau_by_channel": (logs.dau_by_channel, logs.DAU_BY_CHANNEL_SQL),
    "change_log_scan": (orders.change_log_scan, orders.CHANGE_LOG_SCAN_SQL),
    "route_order_inserts": (orders.route_order_inserts, orders.ROUTE_ORDER_INSERTS_SQL),
    "flatten_changes": (orders.flatten_changes, orders.FLATTEN_CHANGES_SQL),
    "route_user_changes": (orders.route_user_changes, orders.ROUTE_USER_CHANGES_SQL),
    "order_change_capture": (streams.order_change_capture, orders.ORDER_CHANGE_CAPTURE_SQL),
    "user_dimension_merge": (sales.user_dimension_merge, sales.USER_DIMENSION_MERGE_SQL),
    "order_headers": (orders.order_headers, orders.ORDER_HEADERS_SQL),
    "order_lines": (orders.order_lines, orders.ORDER_LINES_SQL),
    "clean_orders": (orders.clean_orders, orders.CLEAN_ORDERS_SQL),
    "revenue_total": (orders.revenue_total, orders.REVENUE_TOTAL_SQL),
    "revenue_hourly": (orders.revenue_hourly, orders.REVENUE_HOURLY_SQL),
    "sku_tokens": (orders.sku_tokens, orders.SKU_TOKENS_SQL),
    "daily_totals": (dashboard.daily_totals, dashboard.DAILY_TOTALS_SQL),
    "hourly_vs_yesterday": (dashboard.hourly_vs_yesterday, dashboard.HOURLY_VS_YESTERDAY_SQL),
    "daily_metrics_backfill": (dashboard.daily_metrics_backfill, dashboard.DAILY_METRICS_BACKFILL_SQL),
    "hourly_metrics_backfill": (dashboard.hourly_metrics_backfill, dashboard.HOURLY_METRICS_BACKFILL_SQL),
    "user_dimension_scan": (sales.user_dimension_scan, sales.USER_DIMENSION_SCAN_SQL),
    "user_ages": (sales.user_ages, sales.USER_AGES_SQL),
    "order_line_full_join": (sales.order_line_full_join, sales.ORDER_LINE_FULL_JOIN_SQL),
    "order_line_interval_join": (sales.order_line_interval_join, sales.ORDER_LINE_INTERVAL_JOIN_SQL),
    "enrich_users": (sales.enrich_users, sales.ENRICH_USERS_SQL),
    "sale_detail": (sales.sale_detail, sales.SALE_DETAIL_SQL),
    "broadcast_inner_join": (sales.broadcast_inner_join, sales.BROADCAST_INNER_JOIN_SQL),
    "broadcast_left_join": (sales.broadcast_left_join, sales.BROADCAST_LEFT_JOIN_SQL),
    "broadcast_right_join": (sales.broadcast_right_join, sales.BROADCAST_RIGHT_JOIN_SQL),
    "keyword_search": (sales.keyword_search, sales.KEYWORD_SEARCH_SQL),
    "search_total": (sales.search_total, sales.SEARCH_TOTAL_SQL),
    "search_ranked": (sales.search_ranked, sales.SEARCH_RANKED_SQL),
    "search_page": (sales.search_page, sales.SEARCH_PAGE_SQL),
    "terms_facet": (sales.terms_facet, sales.TERMS_FACET_SQL),
    "gender_split": (sales.gender_split, sales.GENDER_SPLIT_SQL),
    "age_bands": (sales.age_bands, sales.AGE_BANDS_SQL),
    "sale_report_requests": (sales.sale_report_requests, sales.SALE_REPORT_REQUESTS_SQL),
    "device_window_profile": (alerts.device_window_profile, alerts.DEVICE_WINDOW_PROFILE_SQL),
    "coupon_alerts": (alerts.coupon_alerts, alerts.COUPON_ALERTS_SQL),
    "alerts_per_minute": (alerts.alerts_per_minute, alerts.ALERTS_PER_MINUTE_SQL),
    "alerts_daily_summary": (alerts.alerts_daily_summary, alerts.ALERTS_DAILY_SUMMARY_SQL),
    "alert_account_orders": (alerts.alert_account_orders, alerts.ALERT_ACCOUNT_ORDERS_SQL),
    "coupon_rings": (alerts.coupon_rings, alerts.COUPON_RINGS_SQL),
    "merged_user_sale_detail": (sales.merged_user_sale_detail, sales.MERGED_USER_SALE_DETAIL_SQL),
    "product_sales_daily": (sales.product_sales_daily, sales.PRODUCT_SALES_DAILY_SQL),
    "sale_detail_repair": (repairs.sale_detail_repair, repairs.SALE_DETAIL_REPAIR_SQL),
    "alert_log": (alerts.alert_log, alerts.ALERT_LOG_SQL),
    "dashboard_requests_totals": (dashboard.dashboard_requests_totals, dashboard.DASHBOARD_REQUESTS_TOTALS_SQL),
    "dashboard_requests_hourly": (dashboard.dashboard_requests_hourly, dashboard.DASHBOARD_REQUESTS_HOURLY_SQL),
    "topic_read": (streams.topic_read, streams.TOPIC_READ_SQL),
    "dau_stream": (streams.dau_stream, streams.DAU_STREAM_SQL),
    "order_stream": (streams.order_stream, streams.ORDER_STREAM_SQL),
    "fact_upsert": (streams.fact_upsert, streams.FACT_UPSERT_SQL),
    "sale_detail_stream": (streams.sale_detail_stream, streams.SALE_DETAIL_STREAM_SQL),
    "coupon_alert_stream": (streams.coupon_alert_stream, streams.COUPON_ALERT_STREAM_SQL),
    "document_append": (streams.document_append, streams.DOCUMENT_APPEND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_equals_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plan, sql = CASES[name]
    df = plan(spark, data_dir)
    got = df.collect()
    want = duckdb_rows(sql, data_dir, df.columns)
    assert not diff(got, want), diff(got, want)
