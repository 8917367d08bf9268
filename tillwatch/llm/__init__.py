"""Preparation of text corpora for training language models.

Each module holds one operator: a function of DataFrames with its own column
arguments. ``jobs`` applies them, with production settings, to the tables of a
folder. Nothing outside this package imports it.

What holds for all operators: a null text counts as an empty one, a row whose id is
null is handled like any other, repeated rows each get their own (equal) result, an
empty table gives an empty result of the same columns, and columns that an operator
isn't told about are ignored, whatever their names.
"""
