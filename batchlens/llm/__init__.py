"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to whole tables. Nothing else in the library imports
this subpackage.
"""
