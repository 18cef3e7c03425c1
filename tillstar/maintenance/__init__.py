"""Incremental maintenance of stored tables: merges, upserts, history and layout."""
