"""Whole jobs over a cohort folder: preparation, screening, selection, research,
training and scoring."""
