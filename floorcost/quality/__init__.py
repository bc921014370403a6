"""Data quality checks for the sources and for amounts the reports omit or double count."""
