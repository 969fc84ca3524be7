"""Readers for monthly CSV extracts, the rate series, GeoJSON layers and loaded Parquet tables."""
