"""Data-quality checks for source data issues and their impact on the reports."""
