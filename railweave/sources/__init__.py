"""Readers for stored tables, the manifest, downloads, ZIP archives and the CSV files they contain."""
