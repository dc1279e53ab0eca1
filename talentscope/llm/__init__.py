"""Preparation of text corpora for training language models.

Operators take a DataFrame and return a DataFrame; ``jobs`` applies each of
them to the tables of one data folder. Nothing else in the library imports
this package.
"""
