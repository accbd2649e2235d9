"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``subscope.llm.jobs`` applies them to a folder of tables.
"""
