"""Absence detection: alert when an entity's event isn't followed by another within a timeout."""
