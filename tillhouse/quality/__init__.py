"""Data quality rules, SLA checks and summary reporting."""
