SELECT * EXCLUDE (entered_at) FROM incident_feed
