"""Every job of the library by name, for the command line and the tests.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir``
is a lake folder with ``change_feed.parquet`` and the plain tables
``customers``, ``categories`` and ``inventory``.
"""

from __future__ import annotations

from lakewarden.plans import defects, feed, history, legacy, orders, quality
from lakewarden.streaming import jobs as stream_jobs

BATCH_JOBS = {
    "decode_order_changes": feed.decode_order_changes,
    "dead_letter_messages": feed.dead_letter_messages,
    "decode_order_items": feed.decode_order_items,
    "decode_payments": feed.decode_payments,
    "decode_products": feed.decode_products,
    "current_orders": feed.current_orders,
    "current_order_items": feed.current_order_items,
    "current_payments": feed.current_payments,
    "current_products": feed.current_products,
    "redelivered_messages": feed.redelivered_messages,
    "feed_to_current_tables": feed.feed_to_current_tables,
    "late_changes": feed.late_changes,
    "arrival_lag_quantiles": feed.arrival_lag_quantiles,
    "consolidated_orders": orders.consolidated_orders,
    "order_batch_cleanse": orders.order_batch_cleanse,
    "outcome_counts": orders.outcome_counts,
    "quarantine_preview": orders.quarantine_preview,
    "status_repairs": orders.status_repairs,
    "enriched_orders": orders.enriched_orders,
    "order_full_rules_cleanse": orders.order_full_rules_cleanse,
    "full_outcome_counts": orders.full_outcome_counts,
    "order_rule_failures": orders.order_rule_failures,
    "shop_quality_daily": orders.shop_quality_daily,
    "unique_order_ids": quality.unique_order_ids,
    "null_order_ids": quality.null_order_ids,
    "accepted_shop_ids": quality.accepted_shop_ids,
    "accepted_status_scores": quality.accepted_status_scores,
    "freshness_violations": quality.freshness_violations,
    "negative_stock_violations": quality.negative_stock_violations,
    "token_payment_violations": quality.token_payment_violations,
    "fresh_orders_model": quality.fresh_orders_model,
    "quarantine_orders_model": quality.quarantine_orders_model,
    "silver_assertions": quality.silver_assertions,
    "customer_table_contract": quality.customer_table_contract,
    "feed_table_contracts": quality.feed_table_contracts,
    "orphan_references": quality.orphan_references,
    "customer_email_conflicts": quality.customer_email_conflicts,
    "late_arrivals": defects.late_arrivals,
    "double_submits": defects.double_submits,
    "status_regressions": defects.status_regressions,
    "order_bursts": defects.order_bursts,
    "unpaid_orders": defects.unpaid_orders,
    "stock_balances": defects.stock_balances,
    "oversold_products": defects.oversold_products,
    "closing_stock": defects.closing_stock,
    "payment_mismatches": defects.payment_mismatches,
    "unknown_shops": defects.unknown_shops,
    "defect_summary": defects.defect_summary,
    "payment_retries": defects.payment_retries,
    "flash_sales": defects.flash_sales,
    "fulfilment_times": orders.fulfilment_times,
    "feed_type_drift": feed.feed_type_drift,
    "underpriced_lines": defects.underpriced_lines,
    "quarantine_reprocess": orders.quarantine_reprocess,
    "category_sales_daily": orders.category_sales_daily,
    "order_history": history.order_history,
    "recover_lost_changes": history.recover_lost_changes,
    "order_deliveries": legacy.order_deliveries,
    "legacy_migration": legacy.legacy_migration,
}

STREAM_JOBS = {
    "order_stream_cleanse": stream_jobs.order_stream_cleanse,
    "current_order_outcomes": stream_jobs.current_order_outcomes,
    "per_batch_outcome_counts": stream_jobs.per_batch_outcome_counts,
    "watermark_dropped_changes": stream_jobs.watermark_dropped_changes,
    "feed_bronze_landing": stream_jobs.feed_bronze_landing,
    "stream_feed_merge": stream_jobs.stream_feed_merge,
    "stream_order_bursts": stream_jobs.stream_order_bursts,
    "stream_double_submits": stream_jobs.stream_double_submits,
    "stream_unpaid_orders": stream_jobs.stream_unpaid_orders,
    "stream_stock_balances": stream_jobs.stream_stock_balances,
    "stream_late_changes": stream_jobs.stream_late_changes,
    "stream_late_fold": stream_jobs.stream_late_fold,
}

JOBS = {**BATCH_JOBS, **STREAM_JOBS}
