"""Check each SQL-expressible query against its reference SQL on sample data plus edge-case rows."""

import pytest

from region_risk.plans import (
    articles,
    articles_sql,
    dashboard,
    dashboard_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    forecasts,
    forecasts_sql,
    incidents,
    incidents_sql,
    merge,
    merge_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
    workbooks,
    workbooks_sql,
)
from tests.comparing import assert_matches_sql, connect_duckdb

SQL_BY_QUERY = {
    workbooks.workbook_manifest: workbooks_sql.WORKBOOK_MANIFEST_SQL,
    workbooks.latest_snapshots: workbooks_sql.LATEST_SNAPSHOTS_SQL,
    workbooks.sync_workbooks: workbooks_sql.SYNC_WORKBOOKS_SQL,
    incidents.clean_incidents: incidents_sql.CLEAN_INCIDENTS_SQL,
    incidents.build_panel: incidents_sql.BUILD_PANEL_SQL,
    incidents.upsert_panel_deliveries: incidents_sql.UPSERT_PANEL_DELIVERIES_SQL,
    incidents.calendar_panel: incidents_sql.CALENDAR_PANEL_SQL,
    incidents.region_centroids: incidents_sql.REGION_CENTROIDS_SQL,
    incidents.severity_transitions: incidents_sql.SEVERITY_TRANSITIONS_SQL,
    incidents.point_in_time_features: incidents_sql.POINT_IN_TIME_FEATURES_SQL,
    signals.timeline_totals: signals_sql.TIMELINE_TOTALS_SQL,
    signals.classify_responses: signals_sql.CLASSIFY_RESPONSES_SQL,
    signals.resolve_topic_counts: signals_sql.RESOLVE_TOPIC_COUNTS_SQL,
    signals.pending_signal_units: signals_sql.PENDING_SIGNAL_UNITS_SQL,
    signals.ingest_signals: signals_sql.INGEST_SIGNALS_SQL,
    signals.update_topic_cache: signals_sql.UPDATE_TOPIC_CACHE_SQL,
    signals.repair_zero_signals: signals_sql.REPAIR_ZERO_SIGNALS_SQL,
    signals.pivot_cached_counts: signals_sql.PIVOT_CACHED_COUNTS_SQL,
    signals.signal_state_audit: signals_sql.SIGNAL_STATE_AUDIT_SQL,
    signals.dedupe_signals_keep_last: signals_sql.DEDUPE_SIGNALS_KEEP_LAST_SQL,
    signals.dedupe_signals_sum: signals_sql.DEDUPE_SIGNALS_SUM_SQL,
    signals.duplicate_signal_keys: signals_sql.DUPLICATE_SIGNAL_KEYS_SQL,
    articles.tag_article_topics: articles_sql.TAG_ARTICLE_TOPICS_SQL,
    articles.tag_article_countries: articles_sql.TAG_ARTICLE_COUNTRIES_SQL,
    articles.daily_topic_volume: articles_sql.DAILY_TOPIC_VOLUME_SQL,
    articles.signals_from_articles: articles_sql.SIGNALS_FROM_ARTICLES_SQL,
    articles.backfill_signal_history: articles_sql.BACKFILL_SIGNAL_HISTORY_SQL,
    merge.merge_signals: merge_sql.MERGE_SIGNALS_SQL,
    merge.add_signal_topic: merge_sql.ADD_SIGNAL_TOPIC_SQL,
    merge.merge_with_renames: merge_sql.MERGE_WITH_RENAMES_SQL,
    merge.missing_signals_by_country: merge_sql.MISSING_SIGNALS_BY_COUNTRY_SQL,
    merge.suggest_country_renames: merge_sql.SUGGEST_COUNTRY_RENAMES_SQL,
    merge.missing_signals_by_week: merge_sql.MISSING_SIGNALS_BY_WEEK_SQL,
    merge.signal_lead_correlation: merge_sql.SIGNAL_LEAD_CORRELATION_SQL,
    features.training_features: features_sql.TRAINING_FEATURES_SQL,
    features.scoring_features: features_sql.SCORING_FEATURES_SQL,
    features.split_by_week: features_sql.SPLIT_BY_WEEK_SQL,
    features.split_by_position: features_sql.SPLIT_BY_POSITION_SQL,
    features.label_distribution: features_sql.LABEL_DISTRIBUTION_SQL,
    features.balanced_class_weights: features_sql.BALANCED_CLASS_WEIGHTS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT_SQL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP_SQL,
    evaluation.high_risk_roc_auc: evaluation_sql.HIGH_RISK_ROC_AUC_SQL,
    evaluation.high_risk_average_precision: evaluation_sql.HIGH_RISK_AVERAGE_PRECISION_SQL,
    evaluation.alert_thresholds: evaluation_sql.ALERT_THRESHOLDS_SQL,
    forecasts.forecast_from_probabilities: forecasts_sql.FORECAST_FROM_PROBABILITIES_SQL,
    forecasts.forecast_map_layers: forecasts_sql.FORECAST_MAP_LAYERS_SQL,
    forecasts.forecast_watchlist: forecasts_sql.FORECAST_WATCHLIST_SQL,
    forecasts.forecast_backtest: forecasts_sql.FORECAST_BACKTEST_SQL,
    forecasts.escalation_episodes: forecasts_sql.ESCALATION_EPISODES_SQL,
    reports.build_reports: reports_sql.BUILD_REPORTS_SQL,
    reports.latest_week_snapshot: reports_sql.LATEST_WEEK_SNAPSHOT_SQL,
    reports.build_demo_subset: reports_sql.BUILD_DEMO_SUBSET_SQL,
    dashboard.dashboard_view: dashboard_sql.DASHBOARD_VIEW_SQL,
    dashboard.dashboard_search: dashboard_sql.DASHBOARD_SEARCH_SQL,
    dashboard.dashboard_kpis: dashboard_sql.DASHBOARD_KPIS_SQL,
    dashboard.dashboard_top_regions: dashboard_sql.DASHBOARD_TOP_REGIONS_SQL,
    dashboard.dashboard_markers: dashboard_sql.DASHBOARD_MARKERS_SQL,
    dashboard.locate_regions: dashboard_sql.LOCATE_REGIONS_SQL,
    dashboard.forecast_dashboard_view: dashboard_sql.FORECAST_DASHBOARD_VIEW_SQL,
    quality.incident_quality_report: quality_sql.INCIDENT_QUALITY_REPORT_SQL,
    quality.delivery_lag_report: quality_sql.DELIVERY_LAG_REPORT_SQL,
    quality.target_gap_report: quality_sql.TARGET_GAP_REPORT_SQL,
    quality.dataset_profile: quality_sql.DATASET_PROFILE_SQL,
    quality.merged_freshness: quality_sql.MERGED_FRESHNESS_SQL,
    streams.stream_weekly_rollup: streams_sql.STREAM_WEEKLY_ROLLUP_SQL,
    streams.stream_region_features: streams_sql.STREAM_REGION_FEATURES_SQL,
    streams.stream_signal_upsert: streams_sql.STREAM_SIGNAL_UPSERT_SQL,
    streams.stream_responses_to_signals: streams_sql.STREAM_RESPONSES_TO_SIGNALS_SQL,
    streams.stream_article_windows: streams_sql.STREAM_ARTICLE_WINDOWS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, odd_tables, query):
    connection = connect_duckdb(odd_tables)
    expected = connection.sql(SQL_BY_QUERY[query])
    assert expected.limit(1).fetchall(), "agreement on no rows would prove nothing"
    assert_matches_sql(query(spark, odd_tables), expected)
