"""Reusable DataFrame transformations. They take their inputs as arguments and do not reference storage paths."""
