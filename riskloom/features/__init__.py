"""Subscriber feature names, definitions and storage."""
