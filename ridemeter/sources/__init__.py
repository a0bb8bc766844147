"""Ride data sources and result storage."""
