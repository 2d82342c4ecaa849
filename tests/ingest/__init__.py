"""Tests for data sources and batch ingestion."""
