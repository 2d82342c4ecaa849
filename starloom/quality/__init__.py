"""Data quality checks and audits that run on any source, including a warehouse's staging area."""
