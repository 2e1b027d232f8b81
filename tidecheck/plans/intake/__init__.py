"""Ingestion and export of raw CSV sheets."""
