"""Batch ingestion from the operational systems into the staging area."""
