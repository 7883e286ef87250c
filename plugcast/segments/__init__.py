"""Charging behavior profiles and segmentation of vehicle drivers."""
