"""Classify failed responses, match them against error rules, and correlate related errors."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from meterflow.functions import documents
from meterflow.functions.credentials import without_credentials
from meterflow.functions.sql import (
    any_of,
    to_columns,
    explode_structs,
    first_label,
    find_first,
    holds,
    array_length,
    named,
    is_in,
    named_struct,
    map_lookup,
)
from meterflow.functions.text import (
    truncate_to_bytes,
    first_non_empty,
    contains_any,
    trim_or_empty,
    trim_to_null,
)
from meterflow.operators.primitives.joins import (
    attach,
    look_up,
    collect_rules_as_array,
    top_per_key,
)
from meterflow.operators.primitives.parsing import with_computed_once, with_document
from meterflow.operators.reliability.traffic import UPSTREAM_STATUS

STORED_BODY_BYTES = 20 * 1024
RULE_BODY_BYTES = 8 * 1024
MAX_STORED_ATTEMPTS = 32

# Predicates for failures unrelated to service health. Each filter can be enabled by name.
NOISE_FILTERS = {
    "token_counting": "contains(request_path, '/count_tokens')",
    "context_canceled": contains_any("response_body", "context canceled"),
    "no_available_accounts": contains_any("response_body", "no available accounts"),
    "invalid_api_key": contains_any(
        "response_body", "invalid_api_key", "api_key_required"
    ),
    "insufficient_balance": contains_any(
        "response_body",
        "insufficient balance",
        "insufficient account balance",
        "insufficient_quota",
    ),
}

# Error types recognized by clients. Any other type is reported as api_error.
ERROR_TYPES = (
    "invalid_request_error",
    "authentication_error",
    "rate_limit_error",
    "billing_error",
    "subscription_error",
    "upstream_error",
    "overloaded_error",
    "not_found_error",
    "forbidden_error",
)

# Gateway error codes for requests rejected because of billing, quota or user status.
QUOTA_CODES = (
    "INSUFFICIENT_BALANCE",
    "USAGE_LIMIT_EXCEEDED",
    "SUBSCRIPTION_NOT_FOUND",
    "SUBSCRIPTION_INVALID",
)
BUSINESS_CODES = (*QUOTA_CODES, "USER_INACTIVE")

# Fallback that infers the platform from the request path when the group does not provide one.
_PATH_PLATFORMS = {
    "dunlin": "startswith(lower(request_path), '/dunlin/')",
    "cirro": "startswith(lower(request_path), '/v1beta/')",
    "borea": contains_any("request_path", "/responses", "/images/"),
}


def _type_is(*type_prefixes: str) -> str:
    return is_in("error_type", (f"{prefix}_error" for prefix in type_prefixes))


_PHASES = {
    "request": any_of(
        is_in("code", QUOTA_CODES),
        _type_is("billing", "subscription", "invalid_request"),
        f"{_type_is('rate_limit')} AND {contains_any('error_message', 'concurrency', 'pending', 'queue')}",
    ),
    "auth": _type_is("authentication"),
    "upstream": _type_is("rate_limit", "upstream", "overloaded"),
    "routing": f"{_type_is('api')} AND {contains_any('error_message', 'no available accounts')}",
}
_CLIENT_FAULT = _type_is("invalid_request", "authentication", "billing", "subscription")
_IS_RETRYABLE = any_of(
    _type_is("rate_limit"),
    f"status_code >= 500 AND NOT {_CLIENT_FAULT}",
    f"status_code = 429 AND {_type_is('upstream', 'overloaded')}",
)


def drop_noise(failures: DataFrame, filter_names: Collection[str]) -> DataFrame:
    """Drop failures that match any of the named `NOISE_FILTERS`."""
    return failures.where(
        f"NOT {holds(any_of(*(NOISE_FILTERS[name] for name in filter_names)))}"
    )


def classify_failures(failures: DataFrame, groups: DataFrame) -> DataFrame:
    """Classify failures into error log rows and redact credentials. Rows with a malformed or empty body are kept."""
    has_nested_error = documents.is_object("document", "error")
    reported_type = documents.get_string("document", "error.type")
    message = f"if({has_nested_error}, {documents.string('document', 'error.message')}, {documents.string('document', 'message')})"
    classification_columns = to_columns(
        error_type=f"if({is_in(reported_type, ERROR_TYPES)}, {reported_type}, 'api_error')",
        platform=first_non_empty("of_group", first_label(_PATH_PLATFORMS)),
        error_message=message,
        code=f"if({has_nested_error}, NULL, {documents.get_string('document', 'code')})",
        error_phase=first_label(_PHASES, "internal"),
        error_owner=map_lookup(
            "error_phase",
            {"request": "client", "auth": "client", "upstream": "provider"},
            "platform",
        ),
        error_source=map_lookup(
            "error_owner",
            {"client": "client_request", "provider": "upstream_http"},
            "gateway",
        ),
        severity=first_label(
            {"P3": _CLIENT_FAULT, "P1": "status_code = 429 OR status_code >= 500"}, "P2"
        ),
        is_business_limited=holds(is_in("code", BUSINESS_CODES)),
        is_retryable=_IS_RETRYABLE,
        is_count_tokens=NOISE_FILTERS["token_counting"],
        resolved="false",
    )
    context_columns = (
        "id",
        "request_id",
        "user_id",
        "api_key_id",
        "account_id",
        "group_id",
        "request_path",
        "status_code",
        "created_at",
    )
    parsed_failures = with_document(
        failures.select(*context_columns, "response_body"), "response_body"
    )
    return (
        look_up(parsed_failures, groups, "group_id", of_group="platform")
        .withColumns(classification_columns)
        .drop("document", "code", "of_group")
        .withColumnRenamed("response_body", "error_body")
        .withColumns(
            {
                name: without_credentials(name)
                for name in ("error_message", "error_body")
            }
        )
        .withColumns(
            to_columns(error_body=truncate_to_bytes("error_body", STORED_BODY_BYTES))
        )
    )


def with_matching_rule(errors: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the upstream `status` and the `rule_id` of the first matching enabled rule in `error_rules`."""
    has_statuses = f"{array_length('rule.statuses')} > 0"
    has_keywords = f"{array_length('rule.keywords')} > 0"
    status_match = "array_contains(rule.statuses, status)"
    keyword_match = "exists(rule.keywords, keyword -> contains(_body, lower(keyword)))"
    platform_match = f"{array_length('rule.platforms')} = 0 OR exists(rule.platforms, name -> lower(name) = lower(platform))"
    all_match = f"(NOT {has_statuses} OR {status_match}) AND (NOT {has_keywords} OR {keyword_match})"
    rule_predicate = f"rule -> ({platform_match}) AND ({status_match} OR {keyword_match}) AND (NOT {holds('rule.needs_both')} OR {all_match})"
    normalized_body = (
        f"lower(coalesce({truncate_to_bytes('error_body', RULE_BODY_BYTES)}, ''))"
    )
    return (
        with_computed_once(errors, status=UPSTREAM_STATUS, _body=normalized_body)
        .withColumn(
            "_rules", collect_rules_as_array(rules.where("enabled"), "priority", "id")
        )
        .withColumns(to_columns(rule_id=f"{find_first('_rules', rule_predicate)}.id"))
        .drop("_rules", "_body")
    )


def match_error_rules(errors: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `id`, `status` and `rule_id` of each upstream error. `rule_id` is null if no rule matches."""
    return with_matching_rule(errors.where("error_phase = 'upstream'"), rules).select(
        "id", "status", "rule_id"
    )


def link_upstream_errors(errors: DataFrame) -> DataFrame:
    """For each failed request, summarize the other upstream errors with the same request ID.

    Upstream errors are aggregated once per ID, and each row's own contribution is then subtracted. This avoids
    materializing pairs of errors, so the cost stays linear even when many rows share an ID.
    """
    is_upstream = holds("error_phase = 'upstream' AND error_owner = 'provider'")
    id_exprs = {
        name: trim_to_null(name) for name in ("request_id", "client_request_id")
    }
    join_keys = ["matched_on", "shared_id"]
    exploded_ids = explode_structs(
        *(
            named_struct(matched_on=f"'{name}'", shared_id=expr)
            for name, expr in id_exprs.items()
        )
    )
    upstream_errors = (
        errors.where(is_upstream)
        .selectExpr("id", "account_id", "created_at", exploded_ids)
        .where("shared_id IS NOT NULL")
    )
    account_counts = upstream_errors.groupBy(*join_keys, "account_id").agg(
        *named(of_account="count(*)")
    )
    totals = account_counts.groupBy(*join_keys).agg(
        *named(of_id="sum(of_account)", all_accounts="count(account_id)")
    )
    latest_errors = (
        top_per_key(upstream_errors, join_keys, "created_at DESC, id DESC", 2)
        .groupBy(*join_keys)
        .agg(*named(newest="min_by(id, position)", runner_up="max_by(id, position)"))
    )
    request_columns = named(
        matched_on=f"nvl2({id_exprs['request_id']}, 'request_id', 'client_request_id')",
        shared_id=f"coalesce({', '.join(id_exprs.values())})",
        is_supplier=is_upstream,
    )
    failed_requests = (
        errors.where("status_code >= 400")
        .select("id", "account_id", *request_columns)
        .where("shared_id IS NOT NULL")
    )
    summary_columns = named(
        links="of_id - int(is_supplier)",
        accounts="all_accounts - int(is_supplier AND of_account IS NOT NULL)",
        latest_link_id="if(newest = id, runner_up, newest)",
    )
    return (
        attach(
            failed_requests, totals.join(latest_errors, join_keys), join_keys, "inner"
        )
        .where("of_id > int(is_supplier)")
        .transform(
            attach,
            account_counts.where("of_account = 1 AND account_id IS NOT NULL"),
            [*join_keys, "account_id"],
        )
        .select("id", "matched_on", *summary_columns)
    )


def build_attempt_history(errors: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode each error's most recent attempts into cleaned rows with the account name, dropping empty attempts."""
    offset = f"greatest(size(upstream_errors) - {MAX_STORED_ATTEMPTS}, 0)"
    cleaned_attempt = named_struct(
        position=f"{offset} + index + 1",
        **{
            name: f"greatest(attempt.{name}, 0)"
            for name in ("at_unix_ms", "account_id", "upstream_status_code")
        },
        **{
            name: trim_or_empty(f"attempt.{name}")
            for name in ("kind", "message", "detail")
        },
    )
    recent_attempts = f"transform(slice(upstream_errors, {offset} + 1, {MAX_STORED_ATTEMPTS}), (attempt, index) -> {cleaned_attempt})"
    non_empty_attempts = f"filter({recent_attempts}, kept -> kept.upstream_status_code > 0 OR kept.message <> '' OR kept.detail <> '')"
    attempts = errors.selectExpr(
        "id AS error_id",
        f"posexplode(reverse({non_empty_attempts})) AS (later, attempt)",
    )
    flattened_attempts = attempts.selectExpr(
        "error_id", "later + 1 AS recency", "attempt.*"
    )
    return look_up(
        flattened_attempts, accounts, "account_id", account_name="name"
    ).select(
        *(
            "error_id",
            "position",
            "recency",
            "at_unix_ms",
            "account_id",
            "account_name",
            "upstream_status_code",
        ),
        *named(
            kind=truncate_to_bytes("kind", 64),
            message=truncate_to_bytes("message", 2048),
        ),
    )
