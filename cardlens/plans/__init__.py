"""Batch jobs and ready-made reports over a folder of tables."""
