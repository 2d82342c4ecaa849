"""Machine learning models trained on warehouse data with Spark aggregations and MLlib."""

from datetime import date

# Default training cutoff (exclusive) for purchase models.
CUTOFF_DATE = date(2024, 6, 3)
