"""Batch jobs that transform landed exports into bronze, silver and gold tables."""
