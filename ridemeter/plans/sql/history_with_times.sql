SELECT raw.*, event_time FROM history
