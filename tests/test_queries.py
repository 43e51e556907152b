"""Check every exact query against its DuckDB reference SQL, including on edge-case rows."""

import pytest

from chattally.plans import (
    content,
    dashboard,
    ingest,
    maintenance,
    members,
    monitoring,
    running_counts,
    servers,
    words,
)
from chattally.sources.dataset import Dataset
from chattally.streaming.conversations import Conversations
from chattally.streaming.moderation import FloodAlerts, MentionAnswers
from chattally.streaming.replay import replay
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingest.publish_exports: ingest.PUBLISHED_EXPORTS_SQL,
    ingest.publish_legacy_exports: ingest.PUBLISHED_LEGACY_EXPORTS_SQL,
    ingest.encode_export_records: ingest.ENCODED_EXPORT_RECORDS_SQL,
    ingest.republish_archive: ingest.REPUBLISHED_ARCHIVE_SQL,
    ingest.record_verdicts: ingest.RECORD_VERDICTS_SQL,
    ingest.quarantine_export_records: ingest.QUARANTINED_RECORDS_SQL,
    ingest.recover_export_records: ingest.RECOVERED_RECORDS_SQL,
    ingest.audit_export_delivery: ingest.EXPORT_DELIVERY_SQL,
    ingest.stream_log_to_archive: ingest.LOG_COVERAGE_SQL,
    ingest.stream_dead_letters: ingest.DEAD_LETTERS_SQL,
    ingest.log_delay_report: ingest.LOG_DELAYS_SQL,
    ingest.lateness_by_allowance: ingest.LATENESS_BY_ALLOWANCE_SQL,
    running_counts.maintain_running_counts: running_counts.LOG_COUNTS_SQL,
    running_counts.stream_additive_counts: running_counts.LOG_COUNTS_SQL,
    running_counts.stream_word_counts: running_counts.LOG_WORD_COUNTS_SQL,
    running_counts.stream_monthly_counts: running_counts.LOG_MONTH_COUNTS_SQL,
    running_counts.stream_user_counts: running_counts.LOG_USER_COUNTS_SQL,
    running_counts.stream_user_counts_readded: running_counts.READDED_USER_COUNTS_SQL,
    running_counts.stream_drop_redeliveries: running_counts.DEDUPLICATED_USER_COUNTS_SQL,
    running_counts.resume_counts_after_stop: running_counts.RESUMED_COUNTS_SQL,
    running_counts.replay_batch_after_crash: running_counts.DELIVERED_USER_COUNTS_SQL,
    running_counts.backfill_in_bounded_batches: running_counts.BACKFILLED_COUNTS_SQL,
    running_counts.preload_counts_then_stream: running_counts.HANDED_OVER_USER_COUNTS_SQL,
    dashboard.exports_to_dashboard: dashboard.EXPORTS_DASHBOARD_SQL,
    dashboard.refresh_dashboard: dashboard.ARCHIVE_DASHBOARD_SQL,
    dashboard.overall_totals_sql: dashboard.OVERALL_TOTALS_SQL,
    dashboard.top_words: dashboard.TOP_WORDS_SQL,
    dashboard.top_users: dashboard.TOP_USERS_SQL,
    dashboard.user_counts: dashboard.USER_COUNTS_SQL,
    dashboard.message_months: dashboard.MESSAGE_MONTHS_SQL,
    dashboard.monthly_counts: dashboard.MONTHLY_COUNTS_SQL,
    dashboard.monthly_counts_local_time: dashboard.LOCAL_MONTHLY_COUNTS_SQL,
    dashboard.counts_by_year_and_month: dashboard.YEAR_MONTH_COUNTS_SQL,
    dashboard.monthly_series: dashboard.MONTHLY_SERIES_SQL,
    dashboard.months_of_year: dashboard.LATEST_YEAR_MONTHS_SQL,
    dashboard.full_years: dashboard.FULL_YEARS_SQL,
    dashboard.available_years: dashboard.AVAILABLE_YEARS_SQL,
    dashboard.year_activity: dashboard.YEAR_ACTIVITY_SQL,
    words.message_tokens: words.MESSAGE_TOKENS_SQL,
    words.token_spellings: words.TOKEN_SPELLINGS_SQL,
    words.message_words: words.MESSAGE_WORDS_SQL,
    words.word_counts: words.WORD_COUNTS_SQL,
    words.word_counts_unicode: words.UNICODE_WORD_COUNTS_SQL,
    words.readable_word_counts: words.READABLE_WORD_COUNTS_SQL,
    words.audit_stop_words: words.STOP_WORD_AUDIT_SQL,
    words.stop_word_candidates: words.STOP_WORD_CANDIDATES_SQL,
    words.top_words_per_server: words.TOP_WORDS_PER_SERVER_SQL,
    words.server_signature_words: words.SIGNATURE_WORDS_SQL,
    words.trending_words: words.TRENDING_WORDS_SQL,
    words.vocabulary_growth: words.VOCABULARY_GROWTH_SQL,
    words.word_pairs: words.WORD_PAIRS_SQL,
    maintenance.rebuild_count_tables: maintenance.ARCHIVE_COUNTS_SQL,
    maintenance.upsert_replace_counts: maintenance.REPLACED_WORD_COUNTS_SQL,
    maintenance.upsert_add_counts: maintenance.ADDED_USER_COUNTS_SQL,
    maintenance.extend_stop_list: maintenance.EXTENDED_STOP_LIST_COUNTS_SQL,
    maintenance.decode_message_log: maintenance.DECODED_MESSAGES_SQL,
    maintenance.merge_exports_into_archive: maintenance.MERGED_ARCHIVE_SQL,
    maintenance.erase_departed_members: maintenance.ERASED_COUNTS_SQL,
    members.load_member_directory: members.LOADED_DIRECTORY_SQL,
    members.merge_member_directory: members.MERGED_DIRECTORY_SQL,
    members.display_names: members.DISPLAY_NAMES_SQL,
    members.named_user_counts: members.NAMED_USER_COUNTS_SQL,
    members.top_users_per_server: members.TOP_USERS_PER_SERVER_SQL,
    members.monthly_leaderboard: members.MONTHLY_LEADERBOARD_SQL,
    members.role_activity: members.ROLE_ACTIVITY_SQL,
    members.inactive_members: members.INACTIVE_MEMBERS_SQL,
    members.join_cohort_retention: members.COHORT_RETENTION_SQL,
    members.user_profiles: members.USER_PROFILES_SQL,
    servers.activity_rollup: servers.ACTIVITY_ROLLUP_SQL,
    servers.weekday_hour_activity: servers.WEEKDAY_HOUR_ACTIVITY_SQL,
    servers.server_monthly_growth: servers.SERVER_MONTHLY_GROWTH_SQL,
    servers.forecast_monthly_messages: servers.MONTHLY_FORECAST_SQL,
    servers.backtest_forecasts: servers.FORECAST_ERRORS_SQL,
    servers.daily_volume_spikes: servers.DAILY_VOLUME_SPIKES_SQL,
    servers.rolling_active_users: servers.ROLLING_ACTIVE_USERS_SQL,
    servers.monthly_user_flow: servers.MONTHLY_USER_FLOW_SQL,
    servers.channel_response_times: servers.RESPONSE_TIMES_SQL,
    servers.server_name_history: servers.SERVER_NAME_HISTORY_SQL,
    content.shared_link_hosts: content.LINK_HOSTS_SQL,
    content.attachment_types: content.ATTACHMENT_TYPES_SQL,
    content.custom_emoji_usage: content.EMOJI_USAGE_SQL,
    content.mention_edges: content.MENTION_EDGES_SQL,
    content.mention_influence: content.MENTION_INFLUENCE_SQL,
    content.mention_components: content.MENTION_COMPONENTS_SQL,
    monitoring.dashboard_after_each_batch: monitoring.DASHBOARD_HISTORY_SQL,
    monitoring.live_year_choices: monitoring.YEAR_CHOICES_SQL,
    monitoring.stream_late_messages: monitoring.LATE_MESSAGES_SQL,
    monitoring.stream_windowed_activity: monitoring.WINDOWED_ACTIVITY_SQL,
    monitoring.stream_sliding_top_words: monitoring.SLIDING_TOP_WORDS_SQL,
    monitoring.stream_newcomer_activity: monitoring.NEWCOMER_ACTIVITY_SQL,
    monitoring.stream_flood_alerts: monitoring.FLOOD_ALERTS_SQL,
    monitoring.stream_channel_conversations: monitoring.CONVERSATIONS_SQL,
    monitoring.stream_mention_answers: monitoring.MENTION_ANSWERS_SQL,
}

# One query for each iteration, measurement or streaming pattern that could fail on empty input.
EMPTY_INPUT_QUERIES = [
    content.mention_components,
    content.mention_influence,
    dashboard.exports_to_dashboard,
    dashboard.overall_totals_sql,
    dashboard.year_activity,
    ingest.log_delay_report,
    ingest.publish_legacy_exports,
    maintenance.erase_departed_members,
    monitoring.live_year_choices,
    monitoring.stream_channel_conversations,
    monitoring.stream_flood_alerts,
    running_counts.backfill_in_bounded_batches,
    servers.forecast_monthly_messages,
]

# Jobs whose result must not depend on how the messages are divided into batches.
BATCH_INVARIANT_SQL = {
    Conversations: monitoring.CONVERSATIONS_SQL,
    FloodAlerts: monitoring.FLOOD_ALERTS_SQL,
    MentionAnswers: monitoring.MENTION_ANSWERS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("kind", BATCH_INVARIANT_SQL)
def test_job_matches_reference_sql_when_run_incrementally(
    spark, awkward_dir, store, kind
):
    job = kind(store)
    replay(Dataset(spark, awkward_dir).messages, job.start)
    assert_matches_sql(job.read(), awkward_dir, BATCH_INVARIANT_SQL[kind])
