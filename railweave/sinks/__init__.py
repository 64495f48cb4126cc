"""Sinks for GTFS text files and ZIP archives."""
