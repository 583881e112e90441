"""Restartable end-to-end jobs that read, transform and write data."""
