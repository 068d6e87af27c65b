"""Convert raw string tables and CSV files into typed tables."""
