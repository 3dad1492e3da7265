"""Registry of the jobs that can be run by name."""

from queuelens.plans.forecast import baseline, features, prediction, splits, training
from queuelens.plans.ingest import backup, config, exports, polls, tier_sheet
from queuelens.plans.reports import daily, park_days, queue
from queuelens.plans.studies import (
    events,
    overview,
    park_operators,
    parks,
    places,
    quality,
    recorded_events,
    rhythms,
    rides,
    sample,
    sketches,
    spread,
    tiers,
)
from queuelens.streaming import (
    collector,
    live,
    measurements,
    monitor,
    registry,
    scoring,
    standalone,
)

JOB_GROUPS = {
    "Streams": (
        collector.collect_wait_times,
        collector.polls_to_reports,
        standalone.run_collector,
        monitor.monitor_collector,
        scoring.stream_model_scoring,
        registry.register_rides,
        live.stream_poll_throttle,
        live.stream_open_hours_gate,
        live.stream_collection_summary,
        measurements.stream_dedup,
        measurements.stream_hourly_counts,
        measurements.stream_day_close,
    ),
    "Data in and out": (
        polls.sync_schedules,
        polls.register_parks,
        polls.parse_live_polls,
        polls.feed_health,
        config.load_park_config,
        backup.export_csv_backup,
        backup.load_csv_backup,
        exports.publish_wait_facts,
        exports.export_recent_sample,
        tier_sheet.export_tier_template,
        tier_sheet.apply_tier_sheet,
        tier_sheet.tier_sheet_problems,
    ),
    "Daily reports": (
        queue.enqueue_reports,
        queue.pending_reports,
        queue.run_report_scheduler,
        daily.daily_report,
        daily.daily_captions,
        park_days.park_day_stats,
        park_days.park_day_hours,
        park_days.daily_top_rides,
        park_days.star_ride_hourly,
    ),
    "Studies": (
        overview.overview_study,
        sample.sample_study,
        quality.clean_waits,
        quality.column_profile,
        quality.quality_report,
        quality.outlier_parks,
        quality.park_coverage,
        quality.unmatched_keys,
        spread.wait_distribution,
        spread.wait_histogram,
        spread.status_share,
        sketches.approx_ride_quantiles,
        sketches.approx_weekly_distincts,
        rides.top_rides,
        rides.recent_tier_summary,
        rides.ride_downtime,
        rides.open_hours_downtime,
        rides.ride_status_counts,
        rides.park_status_hours,
        places.country_summary,
        places.park_map_points,
        places.continent_box_stats,
        places.brand_summary,
        places.brand_box_stats,
        rhythms.mean_heatmap,
        rhythms.continent_heatmap,
        rhythms.weekly_trend,
        recorded_events.top_recorded_events,
        recorded_events.recorded_event_impact,
        tiers.tier_study,
        tiers.tier_coverage,
        tiers.untiered_rides,
        tiers.tier_heatmap,
        tiers.hourly_wait_band,
        tiers.tier_weekday_box_stats,
        parks.park_profiles,
        parks.park_tier_heatmap,
        parks.park_headliner_ranking,
        parks.park_headliner_curves,
        park_operators.operator_study,
        park_operators.operator_summary,
        park_operators.operator_box_stats,
        park_operators.operator_wait_density,
        park_operators.operator_time_patterns,
        park_operators.parks_within_operator,
        park_operators.weekend_uplift,
        events.event_study,
        events.event_calendar,
        events.tag_events,
        events.event_source_audit,
        events.event_ranking,
        events.park_event_uplift,
        events.tier_event_impact,
        events.event_hourly_curves,
        events.event_box_stats,
        events.event_wait_density,
    ),
    "Forecasts": (
        features.training_set,
        features.ride_features,
        features.park_encoding,
        splits.temporal_split,
        splits.training_sample,
        baseline.baseline_table,
        baseline.baseline_evaluation,
        training.train_wait_model,
        training.train_forest_model,
        training.model_comparison,
        training.model_test_evaluation,
        training.feature_importance,
        training.boosting_early_stop,
        prediction.recent_history,
        prediction.next_wait_features,
        prediction.fresh_next_wait_features,
        prediction.predict_next_wait,
        prediction.forecast_open_hours,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
