"""Recover values rejected by strict cleaning, and resolve names and ids that refer to the same entity."""
