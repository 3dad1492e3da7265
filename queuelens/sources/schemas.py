"""Declared schemas of the source tables. Timestamps are instants, not local wall-clock times."""

TABLE_SCHEMAS = {
    "wait_times": """
        measurement_id bigint, ride_id string, ts timestamp, weekday string, status string,
        wait_time int, evento string""",
    "parks": "park_id bigint, park_name string, country string, continent string",
    "rides": "ride_id string, park_id bigint, ride_name string, tier int, is_active boolean",
    "park_config": """
        name string, slug string, entity_id string, continent string, country string,
        city string, timezone string, operator string, status string,
        eventos array<struct<nombre: string, desde: string, hasta: string>>""",
    "park_locations": "park_name string, lat double, lon double",
    "tier_sheet": "park_name string, ride_name string, tier int",
    "holidays": "holiday_id bigint, holiday_date date, country string, holiday_name string",
    "park_schedules": """
        park_id bigint, schedule_date date, opening_time timestamp, closing_time timestamp""",
    "report_queue": """
        report_id bigint, park_id bigint, report_date date, closing_time timestamp,
        status string, triggered_at timestamp, completed_at timestamp, error_msg string""",
    "live_polls": """
        poll_id bigint, entity_id string, polled_at timestamp, payload string,
        error_msg string""",
    "schedule_polls": "fetch_id bigint, entity_id string, fetched_at timestamp, payload string",
    "backup_lines": "file_path string, line_no int, line_text string",
}
