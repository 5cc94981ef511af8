"""Fitting, tuning, saving, scoring and explaining the two boosted-tree models."""
