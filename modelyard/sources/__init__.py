"""Readers and writers: input tables, CSV and JSON files, models and job outputs."""
