"""Table sources and sinks: folders, databases, CSV exports and bulk-load endpoints."""
