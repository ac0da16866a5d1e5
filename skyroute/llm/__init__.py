"""Operators that turn crawled text into training data.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to the tables of a data folder.  Work that Spark's own
functions cannot express runs as NumPy code over Arrow batches inside tasks;
every shuffle, join and aggregate is Spark's.
"""
