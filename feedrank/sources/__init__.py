"""Readers and writers for raw inputs, CSV, databases, stored tables and the shared scratch folder."""
