"""Operators for preparing language-model training data.

Every operator takes and returns DataFrames and works on all rows and whole texts. ``jobs``
applies them, with their production parameters, to the tables of a folder.
"""
