WITH {{loaded_events}}
SELECT * EXCLUDE (is_new) FROM loaded_events
