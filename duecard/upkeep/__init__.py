"""Maintenance jobs for a live library: recovery, deduplication, archiving and history tracking."""
