"""Readers and parsers that turn stored data into typed DataFrames."""
