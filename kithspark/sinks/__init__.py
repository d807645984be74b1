"""Atomic writers that never delete the caller's data."""
