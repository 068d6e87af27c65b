"""Readers and writers for raw tables, CSV folders, delivered files and published tables."""
