"""Shared utilities for streaming jobs: startup and recovery, state, per-sender watermarks and replay."""
