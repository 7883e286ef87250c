"""Recursive multi-step forecasting, which feeds predictions back in as history."""
