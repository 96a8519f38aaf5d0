"""Each job with a SQL statement of its answer agrees with that SQL (run by DuckDB) on whole tables."""

from __future__ import annotations

import os

import pytest

from dqgate.plans import jobs, monitoring, rule_checks as rc, suggestions as sg
from dqgate.streaming import jobs as stream_jobs
from tests.conftest import scale_dir
from tests.sql_compare import assert_same

CASES = [
    (monitoring.message_loss_audit, monitoring.MESSAGE_LOSS_AUDIT_SQL),
    (jobs.decode_messages, jobs.DECODE_MESSAGES_SQL),
    (jobs.decode_type_errors, jobs.DECODE_TYPE_ERRORS_SQL),
    (jobs.message_rule_report, jobs.MESSAGE_RULE_REPORT_SQL),
    (jobs.message_batch_summary, jobs.MESSAGE_BATCH_SUMMARY_SQL),
    (jobs.message_dataset_report, jobs.MESSAGE_DATASET_REPORT_SQL),
    (jobs.message_failure_breakdown, jobs.MESSAGE_FAILURE_BREAKDOWN_SQL),
    (jobs.message_contract, jobs.MESSAGE_CONTRACT_SQL),
    (jobs.records_gate, jobs.RECORDS_GATE_SQL),
    (jobs.silver_audit, jobs.SILVER_AUDIT_SQL),
    (jobs.stored_reports, jobs.STORED_REPORTS_SQL),
    (stream_jobs.stream_quality_gate, stream_jobs.STREAM_QUALITY_GATE_SQL),
    (rc.raw_age_is_integer, rc.RAW_AGE_IS_INTEGER_SQL),
    (rc.metadata_is_json, rc.METADATA_IS_JSON_SQL),
    (rc.date_parseable, rc.DATE_PARSEABLE_SQL),
    (jobs.classify_record_schemas, jobs.CLASSIFY_RECORD_SCHEMAS_SQL),
    (sg.suggest_and_validate, sg.SUGGEST_AND_VALIDATE_SQL),
    (jobs.duplicate_record_ids, jobs.DUPLICATE_RECORD_IDS_SQL),
    (jobs.records_mostly_report, jobs.RECORDS_MOSTLY_REPORT_SQL),
    (jobs.profile_records, jobs.PROFILE_RECORDS_SQL),
    (jobs.legacy_suite_listing, jobs.LEGACY_SUITE_LISTING_SQL),
    (jobs.schema_properties, jobs.SCHEMA_PROPERTIES_SQL),
    (rc.row_count_at_least_one, rc.ROW_COUNT_AT_LEAST_ONE_SQL),
    (rc.row_count_is_zero, rc.ROW_COUNT_IS_ZERO_SQL),
    (rc.column_count_is_nine, rc.COLUMN_COUNT_IS_NINE_SQL),
    (rc.column_count_equals_nine, rc.COLUMN_COUNT_EQUALS_NINE_SQL),
    (rc.columns_in_order, rc.COLUMNS_IN_ORDER_SQL),
    (rc.columns_are_record_fields, rc.COLUMNS_ARE_RECORD_FIELDS_SQL),
    (rc.min_age_not_negative, rc.MIN_AGE_NOT_NEGATIVE_SQL),
    (rc.max_age_at_most_120, rc.MAX_AGE_AT_MOST_120_SQL),
    (rc.mean_salary_in_range, rc.MEAN_SALARY_IN_RANGE_SQL),
    (rc.salary_sum_not_negative, rc.SALARY_SUM_NOT_NEGATIVE_SQL),
    (rc.salary_stdev_in_range, rc.SALARY_STDEV_IN_RANGE_SQL),
    (rc.salary_median_in_range, rc.SALARY_MEDIAN_IN_RANGE_SQL),
    (rc.role_value_count, rc.ROLE_VALUE_COUNT_SQL),
    (rc.id_unique_share, rc.ID_UNIQUE_SHARE_SQL),
    (rc.name_present_share, rc.NAME_PRESENT_SHARE_SQL),
    (rc.roles_within_clean_set, rc.ROLES_WITHIN_CLEAN_SET_SQL),
    (rc.roles_equal_clean_set, rc.ROLES_EQUAL_CLEAN_SET_SQL),
    (rc.roles_contain_user_and_admin, rc.ROLES_CONTAIN_USER_AND_ADMIN_SQL),
    (rc.most_common_role, rc.MOST_COMMON_ROLE_SQL),
    (rc.salary_quartiles_exact, rc.SALARY_QUARTILES_EXACT_SQL),
    (rc.id_email_unique, rc.ID_EMAIL_UNIQUE_SQL),
    (rc.landing_time_increasing, rc.LANDING_TIME_INCREASING_SQL),
    (rc.landing_time_decreasing, rc.LANDING_TIME_DECREASING_SQL),
    (rc.partition_spread_divergence, rc.PARTITION_SPREAD_DIVERGENCE_SQL),
    (rc.ids_unique, rc.IDS_UNIQUE_SQL),
    (rc.nickname_column_exists, rc.NICKNAME_COLUMN_EXISTS_SQL),
    (rc.id_present, rc.ID_PRESENT_SQL),
    (rc.placeholder_is_null, rc.PLACEHOLDER_IS_NULL_SQL),
    (rc.salary_type_listed, rc.SALARY_TYPE_LISTED_SQL),
    (rc.age_in_range, rc.AGE_IN_RANGE_SQL),
    (rc.role_in_clean_set, rc.ROLE_IN_CLEAN_SET_SQL),
    (rc.role_not_denied, rc.ROLE_NOT_DENIED_SQL),
    (rc.email_matches_shape, rc.EMAIL_MATCHES_SHAPE_SQL),
    (rc.name_without_digit_or_at, rc.NAME_WITHOUT_DIGIT_OR_AT_SQL),
    (rc.email_domain_listed, rc.EMAIL_DOMAIN_LISTED_SQL),
    (rc.name_not_padded, rc.NAME_NOT_PADDED_SQL),
    (rc.email_like_address, rc.EMAIL_LIKE_ADDRESS_SQL),
    (rc.email_not_localhost, rc.EMAIL_NOT_LOCALHOST_SQL),
    (rc.date_in_early_2026, rc.DATE_IN_EARLY_2026_SQL),
    (rc.email_no_space_not_localhost, rc.EMAIL_NO_SPACE_NOT_LOCALHOST_SQL),
    (rc.name_length_in_range, rc.NAME_LENGTH_IN_RANGE_SQL),
    (rc.date_text_ten_chars, rc.DATE_TEXT_TEN_CHARS_SQL),
    (rc.date_matches_iso_format, rc.DATE_MATCHES_ISO_FORMAT_SQL),
    (rc.salary_above_age, rc.SALARY_ABOVE_AGE_SQL),
    (rc.name_equals_email, rc.NAME_EQUALS_EMAIL_SQL),
    (rc.line_flags_allowed, rc.LINE_FLAGS_ALLOWED_SQL),
    (rc.id_name_email_distinct, rc.ID_NAME_EMAIL_DISTINCT_SQL),
    (sg.suggest_not_null, sg.SUGGEST_NOT_NULL_SQL),
    (sg.suggest_unique, sg.SUGGEST_UNIQUE_SQL),
    (sg.suggest_value_set, sg.SUGGEST_VALUE_SET_SQL),
    (sg.suggest_range, sg.SUGGEST_RANGE_SQL),
    (sg.suggest_type, sg.SUGGEST_TYPE_SQL),
    (sg.suggest_email, sg.SUGGEST_EMAIL_SQL),
    (sg.suggest_records_suite, sg.SUGGEST_RECORDS_SUITE_SQL),
]

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(scale_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    folder = scale_dir(scale)
    assert_same(job(spark, folder), sql, folder)
