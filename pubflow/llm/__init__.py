"""Operators that prepare web-scale text for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
them to the stored tables of a folder. Nothing else in the library imports
this package.
"""
