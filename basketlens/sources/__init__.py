"""Readers for raw exports and shop tables, and writers for results."""
