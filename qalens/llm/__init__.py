"""Preparation of training text: cleaning, deduplication, scoring and packing.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to a folder of tables.
"""
