"""Tests for the incremental loads."""
