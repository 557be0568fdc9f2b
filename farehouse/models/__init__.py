"""Warehouse layers, implemented as DataFrame transformations."""
