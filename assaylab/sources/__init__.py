"""Readers of the raw cohort tables and the legacy CSV layout, and writers of results."""
