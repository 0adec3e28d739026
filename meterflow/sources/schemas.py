"""Explicit schemas for the gateway's tables. Schemas are never inferred from the data."""

from meterflow.functions.numbers import AMOUNT, COST, MONEY, PRICE, RATE

_REQUEST_COLUMNS_DDL = """
    user_id bigint, api_key_id bigint, account_id bigint, group_id bigint, subscription_id bigint,
    model string, upstream_model string, service_tier string, reasoning_effort string,
    billing_type smallint, request_type smallint, stream boolean, ws_mode boolean,
    input_tokens int, output_tokens int, cache_creation_tokens int, cache_read_tokens int, image_count int,
    duration_ms int, first_token_ms int"""

_MODEL_MAPPING_DDL = "model_mapping array<struct<pattern: string, target: string>>"

SCHEMAS = {
    "usage_logs": f"""
        id bigint, request_id string, {_REQUEST_COLUMNS_DDL},
        requested_model string, billing_mode string, inbound_endpoint string, upstream_endpoint string,
        user_agent string, ip_address string,
        total_cost {COST}, actual_cost {COST}, account_stats_cost {COST},
        rate_multiplier {RATE}, account_rate_multiplier {RATE}, created_at timestamp""",
    "usage_events": f"""
        event_id bigint, request_id string, session_id string, {_REQUEST_COLUMNS_DDL},
        cache_creation_5m_tokens int, cache_creation_1h_tokens int, image_output_tokens int, image_size string,
        created_at timestamp""",
    "error_logs": """
        id bigint, request_id string, client_request_id string,
        user_id bigint, api_key_id bigint, account_id bigint, group_id bigint,
        platform string, model string, request_path string,
        error_phase string, error_type string, severity string, error_owner string, error_source string,
        status_code int, upstream_status_code int, error_message string, error_body string, duration_ms int,
        is_business_limited boolean, is_count_tokens boolean, resolved boolean,
        upstream_errors array<struct<
            at_unix_ms: bigint, account_id: bigint, upstream_status_code: int,
            kind: string, message: string, detail: string>>,
        created_at timestamp""",
    "exchanges": """
        id bigint, request_id string, user_id bigint, api_key_id bigint, account_id bigint, group_id bigint,
        request_path string, protocol string, status_code int, request_body string, response_body string,
        moderation_scores array<struct<category: string, score: double>>, created_at timestamp""",
    "probe_results": """
        id bigint, monitor_id bigint, model string, is_primary boolean, http_status int,
        expected_answer string, response_text string, latency_ms int, ping_latency_ms int, checked_at timestamp""",
    "payment_orders": f"""
        id bigint, user_id bigint, out_trade_no string, order_type string, payment_type string,
        provider_instance_id string, currency string,
        amount {AMOUNT}, fee_rate {RATE}, pay_amount {AMOUNT}, refund_amount {AMOUNT}, status string,
        subscription_group_id bigint, subscription_days int,
        created_at timestamp, expires_at timestamp, paid_at timestamp,
        audit_log array<struct<action: string, operator: string, detail: string, created_at: timestamp>>""",
    "users": f"""
        id bigint, email string, username string, status string, balance {MONEY}, total_recharged {MONEY},
        concurrency int, rpm_limit int, balance_notify_threshold {MONEY}, balance_notify_threshold_type string,
        inviter_id bigint, rebate_rate_percent {RATE}, created_at timestamp, deleted_at timestamp,
        allowed_group_ids array<bigint>,
        group_overrides array<struct<group_id: bigint, rate_multiplier: {RATE}, rpm_limit: int>>,
        attributes array<struct<name: string, value: string>>,
        subscriptions array<struct<
            id: bigint, group_id: bigint, status: string, starts_at: timestamp, expires_at: timestamp>>,
        redemptions array<struct<code: string, type: string, value: {MONEY}, used_at: timestamp>>,
        affiliate_ledger array<struct<
            id: bigint, action: string, amount: {MONEY}, source_user_id: bigint, source_order_id: bigint,
            frozen_until: timestamp, created_at: timestamp>>""",
    "api_keys": f"""
        id bigint, user_id bigint, group_id bigint, name string, status string, quota {MONEY}, quota_used {MONEY},
        rate_limit_5h {MONEY}, rate_limit_1d {MONEY}, rate_limit_7d {MONEY},
        ip_whitelist array<string>, ip_blacklist array<string>, expires_at timestamp, deleted_at timestamp""",
    "import_lines": "line_id bigint, feed string, line string",
    "accounts": f"""
        id bigint, name string, platform string, type string, status string, schedulable boolean,
        concurrency int, priority int, rate_multiplier {RATE}, proxy_id bigint, group_ids array<bigint>,
        {_MODEL_MAPPING_DDL},
        cooldown_rules array<struct<error_code: int, keywords: array<string>, duration_minutes: int>>,
        quota_daily_limit {MONEY}, quota_weekly_limit {MONEY},
        quota_reset_mode string, quota_reset_hour int, quota_reset_timezone string, window_cost_limit {MONEY},
        session_window_start timestamp, session_window_end timestamp, rate_limit_reset_at timestamp,
        overload_until timestamp, temp_unschedulable_until timestamp, expires_at timestamp,
        auto_pause_on_expired boolean, deleted_at timestamp""",
    "service_groups": f"""
        id bigint, name string, platform string, status string, subscription_type string, is_exclusive boolean,
        rate_multiplier {RATE}, rpm_limit int,
        daily_limit_usd {MONEY}, weekly_limit_usd {MONEY}, monthly_limit_usd {MONEY},
        image_price_1k {MONEY}, image_price_2k {MONEY}, image_price_4k {MONEY},
        image_rate_independent boolean, image_rate_multiplier {RATE},
        channel_id bigint, billing_model_source string, {_MODEL_MAPPING_DDL},
        alert_rules array<struct<
            id: bigint, enabled: boolean, severity: string, metric_type: string, operator: string, threshold: double,
            window_minutes: int, sustained_minutes: int, cooldown_minutes: int,
            silences: array<struct<starts_at: timestamp, ends_at: timestamp>>>>,
        deleted_at timestamp""",
    "rate_cards": f"""
        id bigint, kind string, channel_id bigint, platform string, models array<string>, billing_mode string,
        input_price {PRICE}, output_price {PRICE}, cache_write_price {PRICE}, cache_read_price {PRICE},
        per_request_price {PRICE}, cache_write_1h_price {PRICE}, image_output_price {PRICE},
        priority_input_price {PRICE}, priority_output_price {PRICE}, priority_cache_read_price {PRICE},
        long_context_threshold int,
        intervals array<struct<
            min_tokens: int, max_tokens: int, tier_label: string, input_price: {PRICE}, output_price: {PRICE},
            cache_write_price: {PRICE}, cache_read_price: {PRICE}, per_request_price: {PRICE}>>,
        account_ids array<bigint>, group_ids array<bigint>""",
    # In these two tables, each row populates only the columns that apply to its `kind`.
    "gauge_samples": """
        id bigint, kind string, sampled_at timestamp,
        cpu_usage_percent double, memory_usage_percent double, concurrency_queue_depth int,
        db_ok boolean, cache_ok boolean,
        jobs array<struct<name: string, last_success_at: timestamp, last_error_at: timestamp>>,
        account_id bigint, in_flight int, waiting int, status string, schedulable boolean,
        rate_limit_reset_at timestamp, overload_until timestamp, temp_unschedulable_until timestamp""",
    "service_settings": f"""
        id bigint, kind string,
        account_id bigint, base_rpm int, rpm_sticky_buffer int, rpm_strategy string,
        max_sessions int, session_idle_minutes int, load_factor int,
        quota_total_limit {MONEY}, quota_notify_threshold {MONEY}, quota_notify_threshold_type string,
        enabled boolean, severity string, metric_type string, operator string, threshold double,
        sustained_minutes int, cooldown_minutes int, platform string, group_id bigint,
        patterns array<string>, targets array<string>,
        input_price {PRICE}, output_price {PRICE}, cache_write_price {PRICE}, cache_read_price {PRICE}""",
    "pool_lines": "line_id bigint, feed string, line string",
}
# Requests for preview models, which are priced separately until they are added to the catalog.
SCHEMAS["preview_events"] = SCHEMAS["usage_events"]

# Manually maintained tables that exist only in some deployments.
OPTIONAL_SCHEMAS = {
    # Match on statuses or keywords; needs_both requires all configured criteria. A rule with neither never matches.
    "error_rules": """
        id int, priority int, enabled boolean, platforms array<string>, statuses array<int>, keywords array<string>,
        needs_both boolean""",
    # All conditions in an alternative must be met. A condition compares the balance with an amount or, if it has no
    # operator, requires a subscription to one of its platforms or groups.
    "announcements": f"""
        announcement_id int,
        alternatives array<array<struct<
            operator: string, amount: {MONEY}, platforms: array<string>, group_ids: array<bigint>>>>""",
    "announcement_reads": "announcement_id int, user_id bigint, read_at timestamp",
    # A max_uses of 0 means unlimited.
    "promo_codes": "code string, expires_at timestamp, max_uses int, enabled boolean",
}

# Tables that are read as empty when missing from the data directory.
OPTIONAL_TABLES = {
    *OPTIONAL_SCHEMAS,
    "gauge_samples",
    "service_settings",
    "pool_lines",
    "preview_events",
}
