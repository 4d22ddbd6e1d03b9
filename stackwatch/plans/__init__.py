"""Batch jobs that read their inputs from paths and save tables, models and reports."""
