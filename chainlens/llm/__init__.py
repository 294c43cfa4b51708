"""Operators for preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` binds them to the tables of a data folder. Nothing else in the library
imports this subpackage.
"""
