"""Statistics and models fitted on the cleaned records."""
