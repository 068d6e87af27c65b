"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Each operator reads only its required columns, so
other columns may have any name. An empty input produces an empty result with the usual output schema.
"""
