"""Viewing sessions: playback heartbeats identify only the user, and a second feed maps users to sessions."""
