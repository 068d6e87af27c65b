"""Warehouse tables of cleaned records, and the history and dimension tables derived from them."""
