"""Batch operators over bar tables."""
