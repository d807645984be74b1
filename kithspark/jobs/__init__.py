"""Batch jobs that wire operators to their inputs, quarantine tables and outputs. Safe to rerun."""
