"""Readers for the source files, each validated against a declared schema."""
