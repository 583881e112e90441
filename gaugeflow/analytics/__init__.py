"""Hydrological analytics derived from the readings pool.

Readings are aggregated to one row per station and day, or partitioned into time blocks, before any
per-station sort. This bounds group sizes by the time span and limits skew from high-volume stations.
"""
