"""Scans and sinks: Parquet tables, CSV exports, GeoJSON, shapefile and workbook ingest."""
