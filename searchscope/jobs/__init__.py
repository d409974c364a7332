"""Batch jobs with a restart-safe cursor: archive, export, profile and publish."""
