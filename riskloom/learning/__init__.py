"""Fitting, validating, tuning and explaining boosted-tree risk models."""
