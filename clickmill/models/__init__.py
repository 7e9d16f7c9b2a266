"""Predictive models trained on the event log."""
