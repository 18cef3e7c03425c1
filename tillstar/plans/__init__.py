"""Batch jobs for the data mart: load exports into the landing table, build the star schema and generate reports."""
