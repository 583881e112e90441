"""Brute-force reference implementations of the jobs in plain Python, independent of the library."""
