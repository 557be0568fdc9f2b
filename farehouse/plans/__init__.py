"""Batch jobs that read sources and write or update stored tables."""
