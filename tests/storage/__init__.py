"""Tests for stored tables, the staging area and scratch space."""
