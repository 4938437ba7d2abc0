"""Loads, staging models, marts and runnable jobs."""
