"""Reports for marketing, pricing and logistics.

Each job takes a directory containing either a loaded warehouse or the source tables. Nulls count
as 0 in every sum.
"""

from datetime import date

# Default as-of date for reports.
REPORT_DATE = date(2024, 7, 1)
