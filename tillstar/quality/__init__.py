"""Data quality checks for CSV exports, the landing table, the star schema and its sales records."""
