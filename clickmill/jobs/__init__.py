"""Batch jobs that read an event log and write output tables."""
