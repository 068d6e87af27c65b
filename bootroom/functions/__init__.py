"""Cell-level expressions: cleaning rules, column-to-rule mappings and CSV parsing."""
