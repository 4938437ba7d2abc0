"""Incremental landing of the feeds."""
