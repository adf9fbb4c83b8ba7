"""Extraction of IP addresses from person records."""
