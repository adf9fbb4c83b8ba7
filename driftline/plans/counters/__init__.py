"""Counter feeds: integers encoded as strings, where each value is also its event time in milliseconds."""
