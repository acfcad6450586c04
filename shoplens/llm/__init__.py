"""Operators that prepare web-scale text and vectors for training language models.

Each module holds one operator with its own general interface; ``queries`` applies them to
the stored tables of a data folder. Nothing else in the library imports this subpackage.
"""
