"""Definitions, computation and audits of the hourly panel's point-in-time features."""
