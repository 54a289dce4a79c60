"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames.
The jobs of :mod:`fabline.llm.jobs` read the tables of a data folder and apply
the operators with production parameters.
"""
