"""Readers: Parquet tables, catalogue CSV exports and broker topics."""
