"""Tests for the ML models: output rows, holdout performance and temporal data leakage."""
