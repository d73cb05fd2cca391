SELECT * FROM run_events
