"""Reusable, schema-agnostic DataFrame transformations."""
