"""Tests for report and data quality results not covered by the SQL specifications."""
