"""Readers: stored tables, uploaded CSV files, storage notifications and queue messages."""
