"""Preparing text for language-model training: scoring, filtering, de-duplication, packing and formats.

Every operator takes DataFrames and returns a DataFrame. It reads only the columns its
docstring names, so further columns never clash with its own.
"""
