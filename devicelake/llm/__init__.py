"""Operators for preparing text corpora: encoding, archives, de-duplication, filtering and scoring.

Each module holds one operator with its own parameters; ``jobs`` applies them to
the named tables of a folder.
"""
