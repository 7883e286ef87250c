"""Readers for the supported session log formats, and storage and serving of results."""
