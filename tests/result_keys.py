"""Key columns that uniquely identify a row in each job's result."""

RESULT_KEYS = {
    "ambiguous_places": ["city", "state"],
    "backup_suppliers": ["customer_id", "supplier_rank"],
    "best_matching_recipes": ["customer_id", "suggestion_rank"],
    "broken_references": ["link"],
    "burst_sessions": ["session_id"],
    "coverage_by_state": ["area_level", "state", "city"],
    "customer_preferences": ["customer_id"],
    "customer_profile": ["customer_id"],
    "customers_near_affected_places": ["customer_id"],
    "daily_site_metrics": ["session_day"],
    "distance_matrix": [
        "customer_city",
        "customer_state",
        "supplier_city",
        "supplier_state",
    ],
    "duplicate_customers": ["customer_id"],
    "event_lateness": ["event_day"],
    "first_preference": ["customer_id"],
    "geocode_addresses": ["address_id"],
    "geocode_audit": ["source_table", "outcome"],
    "inactivity_visits": ["session_id", "visit_number"],
    "nearest_supplier": ["customer_id"],
    "outage_reassignment": ["customer_id"],
    "paths_to_recipe": ["path"],
    "payload_field_profile": ["field_name", "json_type"],
    "preference_view_match": ["customer_id"],
    "publish_reports": ["report"],
    "purge_deleted_customers": ["source_table"],
    "recipe_dwell_time": ["recipe_id"],
    "recipe_suggestion": ["customer_id"],
    "recipe_view_positions": ["session_id", "event_position"],
    "requested_reports": ["request"],
    "search_attribution": ["search_term"],
    "searches_before_view": ["session_id"],
    "sequence_events": ["session_id", "event_position"],
    "session_facts": ["session_id"],
    "session_funnel": ["session_day"],
    "similar_recipes": ["recipe_id_a", "recipe_id_b"],
    "stream_activity_merge": ["event_id"],
    "stream_customer_preferences": ["customer_id"],
    "stream_hourly_top_recipes": ["hour_start", "view_rank"],
    "stream_nearest_supplier": ["customer_id"],
    "stream_search_outcomes": ["session_id", "search_event_id", "searched_at"],
    "stream_session_state": ["session_id"],
    "stream_top_urgent_lines": ["customer_key"],
    "supplier_catchments": ["supplier_id"],
    "supplier_tag_demand": ["supplier_id", "tag_rank"],
    "suppliers_within_radius": ["customer_id"],
    "tag_affinity": ["tag_a", "tag_b"],
    "tag_supply_gap": ["tag"],
    "top_lines_summary": ["customer_key", "priority"],
    "top_tags_by_state": ["state", "tag"],
    "top_urgent_lines": ["customer_key"],
    "top_urgent_lines_corrected": ["customer_key"],
    "trending_recipes": ["event_day", "trend_rank"],
    "urgent_spend_concentration": ["customer_key"],
    "urgent_spend_rollup": ["segment", "order_year"],
    "viewed_next": ["recipe_id", "next_rank"],
    "weekly_retention": ["cohort_week", "weeks_later"],
}
