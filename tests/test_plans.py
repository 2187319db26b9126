"""Test that every plan with an exact result returns the same rows as its reference SQL."""

import pytest

from logwharf.plans import (
    basics,
    ingest,
    keyed,
    payloads,
    repairs,
    streams,
    topics,
    traffic,
    words,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_QUERY = {
    basics.add_constant_column: basics.TAGGED_VIEWS_SQL,
    basics.flag_even_viewtimes: basics.EVEN_VIEWTIMES_SQL,
    basics.predicate_hit_rate: basics.PROMPT_DELIVERY_RATE_SQL,
    basics.parse_keyed_lines: basics.PARSED_LINES_SQL,
    basics.inspect_text_records: basics.INSPECTED_TEXT_SQL,
    payloads.decode_plain_pageviews: payloads.PLAIN_PAGEVIEWS_SQL,
    payloads.split_frames: payloads.SPLIT_FRAMES_SQL,
    payloads.decode_framed_pageviews: payloads.FRAMED_PAGEVIEWS_SQL,
    payloads.framed_to_json: payloads.WRITTEN_JSON_SQL,
    payloads.inspect_avro_records: payloads.INSPECTED_AVRO_SQL,
    payloads.encode_framed_records: payloads.ENCODED_VIEWS_SQL,
    payloads.reencode_latest_schema: payloads.MIGRATED_RECORDS_SQL,
    payloads.quarantine_bad_payloads: payloads.BAD_PAYLOADS_SQL,
    payloads.recover_misframed_records: payloads.RECOVERED_RECORDS_SQL,
    payloads.schema_version_usage: payloads.VERSION_USAGE_SQL,
    payloads.reader_compatibility: payloads.READER_COMPATIBILITY_SQL,
    keyed.compact_log: keyed.COMPACTED_LOG_SQL,
    keyed.stream_compacted_table: keyed.COMPACTED_LOG_SQL,
    keyed.precombine_latest_view: keyed.LATEST_VIEWS_SQL,
    keyed.upsert_ordered_batches: keyed.WEEKLY_UPSERTS_SQL,
    keyed.keyed_state_as_of: keyed.RESTORED_STATE_SQL,
    keyed.key_change_history: keyed.KEY_CHANGES_SQL,
    keyed.views_with_profile_as_of: keyed.PROFILES_AS_OF_SQL,
    ingest.archive_topic: ingest.ARCHIVED_RECORDS_SQL,
    ingest.ingest_incremental: ingest.NEW_PAGEVIEWS_SQL,
    ingest.ingest_catch_up: ingest.CATCH_UP_RUNS_SQL,
    ingest.ingest_catalog_table: ingest.TOTALS_PER_DELIVERY_SQL,
    ingest.ingest_all_topics: ingest.ALL_TOPICS_SQL,
    ingest.insert_keep_duplicates: ingest.HISTORY_WITH_INSERTS_SQL,
    repairs.upsert_merge: repairs.MERGED_RECORDS_SQL,
    repairs.backfill_day: repairs.BACKFILLED_RECORDS_SQL,
    repairs.erase_deleted_users: repairs.REMAINING_VIEWS_SQL,
    repairs.rebuild_table: repairs.REBUILT_PARTITIONS_SQL,
    repairs.landed_json_to_pageviews: repairs.PROMOTED_VIEWS_SQL,
    topics.produce_keyed_lines: topics.PRODUCED_RECORDS_SQL,
    topics.repartition_topic: topics.REPARTITIONED_RECORDS_SQL,
    topics.replay_from_time: topics.REPLAYED_RECORDS_SQL,
    topics.declared_partition_coverage: topics.PARTITION_COVERAGE_SQL,
    topics.offset_gaps: topics.OFFSET_GAPS_SQL,
    topics.consumer_lag: topics.CONSUMER_LAG_SQL,
    topics.partition_profile: topics.PARTITION_PROFILE_SQL,
    topics.hot_keys: topics.HOT_KEYS_SQL,
    topics.out_of_order_records: topics.OUT_OF_ORDER_SQL,
    topics.timestamp_key_collisions: topics.TIMESTAMP_COLLISIONS_SQL,
    topics.reconcile_topic_with_table: topics.RECONCILIATION_SQL,
    topics.producer_retries: topics.PRODUCER_RETRIES_SQL,
    topics.scattered_keys: topics.MULTI_PARTITION_KEYS_SQL,
    topics.compaction_savings: topics.COMPACTION_SAVINGS_SQL,
    streams.stream_upsert_by_timestamp: streams.LATEST_PER_TIMESTAMP_SQL,
    streams.stream_framed_upsert: streams.DEDUPLICATED_BY_POSITION_SQL,
    streams.stream_append_partitioned: streams.LANDED_PLAIN_SQL,
    streams.stream_framed_append: streams.LANDED_FRAMED_SQL,
    streams.stream_pageview_table: streams.TYPED_PAGEVIEWS_SQL,
    streams.stream_drop_retries: streams.DISTINCT_VIEWS_SQL,
    streams.stream_enrich_views: streams.ENRICHED_VIEWS_SQL,
    streams.stream_processed_topic: streams.PROCESSED_RECORDS_SQL,
    words.running_word_count: words.WORD_TOTALS_SQL,
    words.per_second_word_count: words.WORDS_PER_SECOND_SQL,
    words.stream_sliding_word_counts: words.WORDS_PER_WINDOW_SQL,
    traffic.page_counts: traffic.PAGE_COUNTS_SQL,
    traffic.page_counts_incremental: traffic.UPDATED_PAGE_COUNTS_SQL,
    traffic.stream_page_counts_to_topic: traffic.PUBLISHED_COUNTS_SQL,
    traffic.stream_hourly_page_counts: traffic.HOURLY_PAGE_COUNTS_SQL,
    traffic.stream_visitor_sessions: traffic.SESSIONS_SQL,
    traffic.top_pages_daily: traffic.TOP_PAGES_SQL,
    traffic.page_transitions: traffic.TRANSITIONS_SQL,
}


@pytest.mark.parametrize("plan", EXPECTED_SQL_BY_QUERY)
def test_plan_matches_sql_on_captured_tables(spark, test_data, plan):
    data_dir = test_data / "sf0.001"
    assert_matches_sql(
        plan(spark, str(data_dir)), EXPECTED_SQL_BY_QUERY[plan], data_dir
    )


@pytest.mark.parametrize("plan", EXPECTED_SQL_BY_QUERY)
def test_plan_matches_sql_on_edge_case_tables(spark, odd_tables, plan):
    assert_matches_sql(
        plan(spark, str(odd_tables)), EXPECTED_SQL_BY_QUERY[plan], odd_tables
    )
