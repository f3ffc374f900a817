SELECT * EXCLUDE (window_hours, late_events) FROM {{mission_activity(6)}}
