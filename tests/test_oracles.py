"""Every query with reference SQL equals it at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import pytest

from millrace.plans import images, pages, patients, records, sensors, transactions, weather, words
from tests.compare import assert_same

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_by_initial, words.WORD_COUNT_BY_INITIAL_SQL),
    (words.word_count_by_keyword, words.WORD_COUNT_BY_KEYWORD_SQL),
    (words.chained_word_count, words.CHAINED_WORD_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.file_line_stats, words.FILE_LINE_STATS_SQL),
    (transactions.customer_totals, transactions.CUSTOMER_TOTALS_SQL),
    (weather.fill_station_gaps, weather.FILL_STATION_GAPS_SQL),
    (transactions.customer_value_segments, transactions.CUSTOMER_VALUE_SEGMENTS_SQL),
    (pages.url_reputation, pages.URL_REPUTATION_SQL),
    (sensors.sensor_records_with_temperature, sensors.SENSOR_RECORDS_WITH_TEMPERATURE_SQL),
    (sensors.sensor_faults_together, sensors.SENSOR_FAULTS_TOGETHER_SQL),
    (transactions.txn_parse_validate, transactions.TXN_PARSE_VALIDATE_SQL),
    (transactions.customer_parse_validate, transactions.CUSTOMER_PARSE_VALIDATE_SQL),
    (transactions.txn_dedup, transactions.TXN_DEDUP_SQL),
    (transactions.customer_category_totals, transactions.CUSTOMER_CATEGORY_TOTALS_SQL),
    (transactions.state_city_totals, transactions.STATE_CITY_TOTALS_SQL),
    (transactions.monthly_revenue, transactions.MONTHLY_REVENUE_SQL),
    (transactions.top_customers_by_spend, transactions.TOP_CUSTOMERS_BY_SPEND_SQL),
    (transactions.unknown_customer_txns, transactions.UNKNOWN_CUSTOMER_TXNS_SQL),
    (transactions.customers_without_txns, transactions.CUSTOMERS_WITHOUT_TXNS_SQL),
    (transactions.totals_by_profession, transactions.TOTALS_BY_PROFESSION_SQL),
    (transactions.payment_method_mix, transactions.PAYMENT_METHOD_MIX_SQL),
    (transactions.txn_delivery_lag, transactions.TXN_DELIVERY_LAG_SQL),
    (transactions.txn_corrections, transactions.TXN_CORRECTIONS_SQL),
    (transactions.customer_activity_span, transactions.CUSTOMER_ACTIVITY_SPAN_SQL),
    (records.parse_key_values, records.PARSE_KEY_VALUES_SQL),
    (records.key_value_sums, records.KEY_VALUE_SUMS_SQL),
    (records.key_value_stats, records.KEY_VALUE_STATS_SQL),
    (records.kv_top_keys, records.KV_TOP_KEYS_SQL),
    (records.kv_case_variants, records.KV_CASE_VARIANTS_SQL),
    (records.yearly_max_temperature, records.YEARLY_MAX_TEMPERATURE_SQL),
    (records.yearly_temperature_range, records.YEARLY_TEMPERATURE_RANGE_SQL),
    (records.weighted_month_counters, records.WEIGHTED_MONTH_COUNTERS_SQL),
    (records.monthly_event_counts, records.MONTHLY_EVENT_COUNTS_SQL),
    (records.event_label_counts, records.EVENT_LABEL_COUNTS_SQL),
    (records.area_lookup_join, records.AREA_LOOKUP_JOIN_SQL),
    (records.area_totals, records.AREA_TOTALS_SQL),
    (records.unmatched_area_codes, records.UNMATCHED_AREA_CODES_SQL),
    (records.lookup_conflicts, records.LOOKUP_CONFLICTS_SQL),
    (sensors.sensor_type_filter, sensors.SENSOR_TYPE_FILTER_SQL),
    (sensors.sensor_status_summary, sensors.SENSOR_STATUS_SUMMARY_SQL),
    (sensors.sensor_latest_status, sensors.SENSOR_LATEST_STATUS_SQL),
    (sensors.sorted_sensor_records, sensors.SORTED_SENSOR_RECORDS_SQL),
    (sensors.sensor_parse_validate, sensors.SENSOR_PARSE_VALIDATE_SQL),
    (sensors.sensor_daily_summary, sensors.SENSOR_DAILY_SUMMARY_SQL),
    (patients.patient_parse_validate, patients.PATIENT_PARSE_VALIDATE_SQL),
    (patients.patient_field_completeness, patients.PATIENT_FIELD_COMPLETENESS_SQL),
    (images.image_digest_index, images.IMAGE_DIGEST_INDEX_SQL),
    (images.image_duplicates, images.IMAGE_DUPLICATES_SQL),
    (images.image_duplicate_groups, images.IMAGE_DUPLICATE_GROUPS_SQL),
    (weather.weather_parse_validate, weather.WEATHER_PARSE_VALIDATE_SQL),
    (weather.monthly_temperature_extremes, weather.MONTHLY_TEMPERATURE_EXTREMES_SQL),
    (weather.monthly_max_temperature, weather.MONTHLY_MAX_TEMPERATURE_SQL),
    (weather.hot_cold_days, weather.HOT_COLD_DAYS_SQL),
    (weather.weather_daily_upsert, weather.WEATHER_DAILY_UPSERT_SQL),
    (weather.hot_cold_day_counts, weather.HOT_COLD_DAY_COUNTS_SQL),
    (weather.weather_missing_report, weather.WEATHER_MISSING_REPORT_SQL),
    (weather.inconsistent_readings, weather.INCONSISTENT_READINGS_SQL),
    (weather.first_reading_per_station, weather.FIRST_READING_PER_STATION_SQL),
    (weather.hot_day_streaks, weather.HOT_DAY_STREAKS_SQL),
    (weather.weather_correction_changes, weather.WEATHER_CORRECTION_CHANGES_SQL),
    (weather.weather_station_coverage_by_month, weather.WEATHER_STATION_COVERAGE_BY_MONTH_SQL),
    (words.file_keywords, words.FILE_KEYWORDS_SQL),
    (transactions.customer_cohorts, transactions.CUSTOMER_COHORTS_SQL),
    (transactions.products_bought_together, transactions.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (transactions.revenue_as_reported, transactions.REVENUE_AS_REPORTED_SQL),
    (sensors.sensor_status_durations, sensors.SENSOR_STATUS_DURATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder_name, query, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same(query(spark, folder), folder, sql)
