FROM event_mappings
