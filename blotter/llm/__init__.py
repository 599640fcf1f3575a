"""Preparation of text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame.
Operators that judge or rewrite single rows append one struct column (its name
is a parameter; a column of that name is replaced) and leave every other column
as it is.  ``queries`` applies the operators to the tables of a folder.
"""
