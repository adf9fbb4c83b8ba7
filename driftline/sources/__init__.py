"""Data sources: recorded feeds, monitored directories and text sockets."""
