"""Reusable table-maintenance operators."""
