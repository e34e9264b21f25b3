"""The output columns of every job, as Spark DDL: names, order and types.

These are part of each job's interface: downstream tables and reports rely on
them, and the tests check every job against this list.  Money is
``decimal(19,2)`` and a sum of money ``decimal(29,2)``; times are UTC.
"""

OUTPUT_COLUMNS: dict[str, str] = {
    "active_customers": "metric_time__day date, customers_last_7_days bigint, customers_last_30_days bigint",
    "merge_orders_by_month": (
        "ordered_month date, rows_before bigint, rows_replaced bigint, rows_added bigint, rows_after bigint"
    ),
    "order_value_percentiles": (
        "location_id string, orders bigint, median_order_total decimal(19,2), p90_order_total decimal(19,2)"
    ),
    "stream_country_history": "customer_id string, customer_country_code string, valid_from timestamp, valid_to timestamp",
    "post_product_mentions": "product_id string, posts bigint, posts_by_buyers bigint",
    "products_bought_together": (
        "product_id_a string, product_id_b string, orders_together bigint, orders_with_a bigint, orders_with_b bigint"
    ),
    "publish_tested_orders": (
        "order_id string, customer_id string, ordered_at timestamp, subtotal decimal(19,2), tax_paid "
        "decimal(19,2), order_total decimal(19,2), order_items_subtotal decimal(29,2), failed_tests string"
    ),
    "query_metrics": (
        "location_name string, customer_type string, metric_time__month date, orders bigint, food_orders "
        "bigint, revenue decimal(29,2), customers_with_orders bigint"
    ),
    "refresh_marts": (
        "customer_id string, customer_name string, count_lifetime_orders bigint, first_ordered_at timestamp, "
        "last_ordered_at timestamp, lifetime_spend_pretax decimal(29,2), lifetime_tax_paid decimal(29,2), "
        "lifetime_spend decimal(29,2), customer_type string"
    ),
    "refresh_saved_queries": "customer_name string, metric_time__day date, orders bigint",
    "predict_returning_customers": "customer_id string, order_probability double, has_ordered boolean",
    "running_totals_by_location": (
        "location_id string, metric_time__day date, orders_last_7_days bigint, cumulative_revenue decimal(29,2)"
    ),
    "append_order_feed": (
        "feed_seq bigint, id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, "
        "tax_paid bigint, order_total bigint"
    ),
    "build_marts": (
        "customer_id string, customer_name string, count_lifetime_orders bigint, first_ordered_at timestamp, "
        "last_ordered_at timestamp, lifetime_spend_pretax decimal(29,2), lifetime_tax_paid decimal(29,2), "
        "lifetime_spend decimal(29,2), customer_type string"
    ),
    "calendar_attributes": (
        "id string, ordered_at timestamp, weekday int, is_weekend boolean, minute_of_day int, season string"
    ),
    "check_accepted_values": "product_type string, n bigint",
    "check_expression": (
        "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents "
        "bigint, order_total_cents bigint, subtotal decimal(19,2), tax_paid decimal(19,2), order_total "
        "decimal(19,2), ordered_at timestamp"
    ),
    "check_not_null": (
        "product_id string, product_name string, product_type string, product_description string, "
        "product_price decimal(19,2), is_food_item int, is_drink_item int"
    ),
    "check_relationship": "order_item_id string, order_id string, product_id string",
    "check_unique": "order_id string, n bigint",
    "cumulative_revenue_by_month": "metric_time__month date, cumulative_revenue decimal(29,2)",
    "customer_retention_by_cohort": (
        "cohort_month date, active_month date, months_since int, active_customers bigint, cohort_customers "
        "bigint, retention double"
    ),
    "export_query": "customer_name string, metric_time__day date, orders bigint",
    "export_raw_csv": "name string, rows bigint",
    "filtered_daily_metrics": (
        "metric_time__day date, orders bigint, order_total decimal(29,2), revenue decimal(29,2)"
    ),
    "high_water_marks": "table_name string, max_time timestamp",
    "incremental_filter": (
        "feed_seq bigint, id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, "
        "tax_paid bigint, order_total bigint"
    ),
    "int_customers": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date, customer_surrogate_key string"
    ),
    "land_sources": "source string, rows_read bigint, rows_loaded bigint, rows_rejected bigint",
    "mart_customers": (
        "customer_id string, customer_name string, count_lifetime_orders bigint, first_ordered_at timestamp, "
        "last_ordered_at timestamp, lifetime_spend_pretax decimal(29,2), lifetime_tax_paid decimal(29,2), "
        "lifetime_spend decimal(29,2), customer_type string"
    ),
    "mart_locations": "location_id string, location_name string, tax_rate double, opened_at timestamp",
    "mart_order_items": (
        "order_item_id string, order_id string, product_id string, ordered_at timestamp, product_name string, "
        "product_price decimal(19,2), is_food_item int, is_drink_item int, supply_cost decimal(29,2)"
    ),
    "mart_orders": (
        "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents "
        "bigint, order_total_cents bigint, subtotal decimal(19,2), tax_paid decimal(19,2), order_total "
        "decimal(19,2), ordered_at timestamp, order_cost decimal(29,2), order_items_subtotal decimal(29,2), "
        "count_food_items bigint, count_drink_items bigint, count_order_items bigint, is_food_order boolean, "
        "is_drink_order boolean, customer_order_number bigint"
    ),
    "mart_products": (
        "product_id string, product_name string, product_type string, product_description string, "
        "product_price decimal(19,2), is_food_item int, is_drink_item int"
    ),
    "mart_supplies": (
        "supply_uuid string, supply_id string, product_id string, supply_name string, supply_cost "
        "decimal(19,2), is_perishable_supply boolean"
    ),
    "materialize_table": "location_id string, location_name string, tax_rate double, opened_at timestamp",
    "materialize_view": (
        "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents "
        "bigint, order_total_cents bigint, subtotal decimal(19,2), tax_paid decimal(19,2), order_total "
        "decimal(19,2), ordered_at timestamp"
    ),
    "merge_customer_loads": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date, customer_surrogate_key string"
    ),
    "merge_upsert": (
        "id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, tax_paid bigint, "
        "order_total bigint"
    ),
    "metric_average_revenue": "metric_time__day date, average_revenue double",
    "metric_average_tax_rate": "metric_time__day date, average_tax_rate double",
    "metric_cumulative_revenue": "metric_time__day date, cumulative_revenue decimal(29,2)",
    "metric_customer_lifetime": (
        "metric_time__day date, count_lifetime_orders bigint, lifetime_spend_pretax decimal(29,2), "
        "lifetime_spend decimal(29,2)"
    ),
    "metric_customers_with_orders": "metric_time__day date, customers_with_orders bigint",
    "metric_drink_revenue": "metric_time__day date, drink_revenue decimal(29,2)",
    "metric_food_orders": "metric_time__day date, food_orders bigint",
    "metric_food_revenue": "metric_time__day date, food_revenue decimal(29,2)",
    "metric_food_revenue_pct": "metric_time__day date, food_revenue_pct double",
    "metric_large_order": "metric_time__day date, large_order bigint",
    "metric_locations_with_orders": "metric_time__day date, locations_with_orders bigint",
    "metric_median_revenue": "metric_time__day date, median_revenue decimal(19,2)",
    "metric_new_customer": "metric_time__day date, new_customer bigint",
    "metric_order_cost": "metric_time__day date, order_cost decimal(29,2)",
    "metric_order_gross_profit": "metric_time__day date, order_gross_profit decimal(30,2)",
    "metric_order_total": "metric_time__day date, order_total decimal(29,2)",
    "metric_orders": "metric_time__day date, orders bigint",
    "metric_orders_fill_nulls_with_zero": "metric_time__day date, orders_fill_nulls_with_zero bigint",
    "metric_orders_last_7_days": "metric_time__day date, orders_last_7_days bigint",
    "metric_revenue": "metric_time__day date, revenue decimal(29,2)",
    "metric_revenue_growth_mom": "metric_time__month date, revenue_growth_mom double",
    "metric_tax_paid": "metric_time__day date, tax_paid decimal(29,2)",
    "metric_twice_orders_fill_nulls_with_0": "metric_time__day date, twice_orders_fill_nulls_with_0 bigint",
    "new_customer_orders": "customer_name string, metric_time__day date, orders bigint",
    "new_customer_orders_result": "customer_name string, metric_time__day date, orders bigint",
    "order_details": (
        "order_id string, customer_id string, count_items bigint, subtotal_food_items decimal(29,2), "
        "subtotal_drink_items decimal(29,2), location_name string, is_first_order boolean"
    ),
    "order_metrics": (
        "order_id string, metric_time__day date, customer_name string, customer_type string, "
        "first_ordered_day date, order_total decimal(29,2), orders bigint, large_order bigint, food_orders "
        "bigint"
    ),
    "orders_by_customer_country": "metric_time__day date, customer_country_code string, orders bigint",
    "price_orders": "id string, subtotal bigint, tax_paid bigint, order_total bigint",
    "product_monthly_revenue": (
        "product_id string, product_name string, metric_time__month date, items_sold bigint, revenue "
        "decimal(29,2)"
    ),
    "purchasing_customers": "id string, name string",
    "quality_report": "test_name string, model string, kind string, failures bigint, status string",
    "read_source": (
        "id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, tax_paid bigint, "
        "order_total bigint"
    ),
    "snapshot_as_of": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date, customer_surrogate_key string, valid_from timestamp, valid_to timestamp"
    ),
    "snapshot_check": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date, valid_from timestamp, valid_to timestamp"
    ),
    "snapshot_customer_history": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date, customer_surrogate_key string, valid_from timestamp, valid_to timestamp"
    ),
    "source_freshness": "source string, max_loaded_at timestamp, age_seconds bigint, status string",
    "stg_customers": (
        "customer_id string, customer_name string, customer_email string, customer_country_code string, "
        "customer_signup_at date"
    ),
    "stg_locations": "location_id string, location_name string, tax_rate double, opened_at timestamp",
    "stg_order_items": "order_item_id string, order_id string, product_id string",
    "stg_orders": (
        "order_id string, location_id string, customer_id string, subtotal_cents bigint, tax_paid_cents "
        "bigint, order_total_cents bigint, subtotal decimal(19,2), tax_paid decimal(19,2), order_total "
        "decimal(19,2), ordered_at timestamp"
    ),
    "stg_products": (
        "product_id string, product_name string, product_type string, product_description string, "
        "product_price decimal(19,2), is_food_item int, is_drink_item int"
    ),
    "stg_supplies": (
        "supply_uuid string, supply_id string, product_id string, supply_name string, supply_cost "
        "decimal(19,2), is_perishable_supply boolean"
    ),
    "stg_tweets": "tweet_id string, customer_id string, tweeted_at timestamp, content string",
    "store_daily_sales": (
        "location_name string, metric_time__day date, orders bigint, order_total decimal(29,2), tax_paid "
        "decimal(29,2), customers_with_orders bigint"
    ),
    "stream_order_feed": (
        "id string, customer string, ordered_at timestamp, store_id string, subtotal bigint, tax_paid bigint, "
        "order_total bigint, feed_seq bigint"
    ),
    "stream_stage_tweets": "tweet_id string, customer_id string, tweeted_at timestamp, content string",
    "supply_cost_by_month": (
        "supply_id string, supply_name string, metric_time__month date, items_using bigint, supply_cost "
        "decimal(29,2)"
    ),
    "table_diff": "side string, id string, subtotal bigint, tax_paid bigint, order_total bigint",
    "time_spine": "date_day date",
    "trading_status": (
        "id string, store_id string, ordered_at timestamp, days_since_open int, has_opened boolean, in_hours "
        "boolean"
    ),
    "weekly_revenue": "metric_time__week date, revenue decimal(29,2)",
    "write_partitioned": "customer_signup_at date, rows bigint",
}
