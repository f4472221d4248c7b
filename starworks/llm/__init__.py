"""Preparation of text corpora for language-model training.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this subpackage depends on it.
"""
