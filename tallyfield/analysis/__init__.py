"""Data quality reports and exploratory analyses of the feed and the panels."""
