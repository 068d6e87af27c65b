"""Data quality reports: which values cleaning rejects and why, and issues in the values it accepts."""
