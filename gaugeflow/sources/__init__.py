"""Readers, parsers, providers and output tables."""
