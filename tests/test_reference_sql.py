"""Every batch query with reference SQL returns exactly what the SQL returns, on the
small tables and on the tables with NULLs, repeated rows and repeated keys."""

import pytest

from eventlake.plans import activity, dimensions, orders, pings, tags, words
from tests.helpers import assert_same, duck, spark_rows, sql_rows

CASES = {
    "author_daily_activity": (activity.author_daily_activity_query, activity.AUTHOR_DAILY_ACTIVITY_SQL),
    "channel_daily_activity": (activity.channel_daily_activity_query, activity.CHANNEL_DAILY_ACTIVITY_SQL),
    "top_authors_daily": (activity.top_authors_daily_query, activity.TOP_AUTHORS_DAILY_SQL),
    "reaction_counts": (activity.reaction_counts_query, activity.REACTION_COUNTS_SQL),
    "channel_subscribers": (activity.channel_subscribers_query, activity.CHANNEL_SUBSCRIBERS_SQL),
    "late_event_report": (activity.late_event_report_query, activity.LATE_EVENT_REPORT_SQL),
    "preview": (activity.preview_query, activity.PREVIEW_SQL),
    "rolling_tag_candidates": (tags.rolling_tag_candidates_query, tags.ROLLING_TAG_CANDIDATES_SQL),
    "new_tag_candidates": (tags.new_tag_candidates_query, tags.NEW_TAG_CANDIDATES_SQL),
    "tag_author_counts": (tags.tag_author_counts_query, tags.TAG_AUTHOR_COUNTS_SQL),
    "daily_tag_authors": (tags.daily_tag_authors_query, tags.DAILY_TAG_AUTHORS_SQL),
    "verified_tag_usage": (tags.verified_tag_usage_query, tags.VERIFIED_TAG_USAGE_SQL),
    "channel_top_tags": (tags.channel_top_tags_query, tags.CHANNEL_TOP_TAGS_SQL),
    "tag_variant_groups": (tags.tag_variant_groups_query, tags.TAG_VARIANT_GROUPS_SQL),
    "tag_cooccurrence": (tags.tag_cooccurrence_query, tags.TAG_COOCCURRENCE_SQL),
    "tag_clusters": (tags.tag_clusters_query, tags.TAG_CLUSTERS_SQL),
    "unknown_word_counts": (words.unknown_word_counts_query, words.UNKNOWN_WORD_COUNTS_SQL),
    "top_words": (words.top_words_query, words.TOP_WORDS_SQL),
    "word_counts_per_file": (words.word_counts_per_file_query, words.WORD_COUNTS_PER_FILE_SQL),
    "word_counts_hourly": (words.word_counts_hourly_query, words.WORD_COUNTS_HOURLY_SQL),
    "dictionary_coverage": (words.dictionary_coverage_query, words.DICTIONARY_COVERAGE_SQL),
    "dictionary_quality": (words.dictionary_quality_query, words.DICTIONARY_QUALITY_SQL),
    "text_file_dedup": (words.text_file_dedup_query, words.TEXT_FILE_DEDUP_SQL),
    "latest_client_location": (pings.latest_client_location_query, pings.LATEST_CLIENT_LOCATION_SQL),
    "client_daily_pings": (pings.client_daily_pings_query, pings.CLIENT_DAILY_PINGS_SQL),
    "ping_quality_report": (pings.ping_quality_report_query, pings.PING_QUALITY_REPORT_SQL),
    "ping_late_arrivals": (pings.ping_late_arrivals_query, pings.PING_LATE_ARRIVALS_SQL),
    "client_sessions": (pings.client_sessions_query, pings.CLIENT_SESSIONS_SQL),
    "ping_grid_density": (pings.ping_grid_density_query, pings.PING_GRID_DENSITY_SQL),
    "client_daily_distance": (pings.client_daily_distance_query, pings.CLIENT_DAILY_DISTANCE_SQL),
    "topic_batch_scan": (orders.topic_batch_scan_query, orders.TOPIC_BATCH_SCAN_SQL),
    "order_staging": (orders.order_staging_batch_query, orders.ORDER_STAGING_SQL),
    "order_enrichment": (orders.order_enrichment_batch_query, orders.ORDER_ENRICHMENT_SQL),
    "order_rejects": (orders.order_rejects_batch_query, orders.ORDER_REJECTS_SQL),
    "order_message_outcomes": (orders.order_outcomes_batch_query, orders.ORDER_MESSAGE_OUTCOMES_SQL),
    "reject_reason_daily": (orders.reject_reason_daily_query, orders.REJECT_REASON_DAILY_SQL),
    "order_status_changes": (orders.order_status_changes_query, orders.ORDER_STATUS_CHANGES_SQL),
    "staging_history": (orders.staging_history_query, orders.STAGING_HISTORY_SQL),
    "order_typed_view": (orders.order_typed_view_query, orders.ORDER_TYPED_VIEW_SQL),
    "order_items_flat": (orders.order_items_flat_query, orders.ORDER_ITEMS_FLAT_SQL),
    "restaurant_daily_revenue": (orders.restaurant_daily_revenue_query, orders.RESTAURANT_DAILY_REVENUE_SQL),
    "user_order_stats": (orders.user_order_stats_query, orders.USER_ORDER_STATS_SQL),
    "product_popularity": (orders.product_popularity_query, orders.PRODUCT_POPULARITY_SQL),
    "kv_dimension_put": (dimensions.kv_dimension_put_query, dimensions.KV_DIMENSION_PUT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_tables, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, small_tables)), sql_rows(duck(small_tables), sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd_rows(spark, odd_tables, name):
    query, sql = CASES[name]
    assert_same(spark_rows(query(spark, odd_tables)), sql_rows(duck(odd_tables), sql))
