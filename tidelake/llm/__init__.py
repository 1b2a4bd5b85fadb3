"""Preparation of text corpora for training language models.

Each module holds one operator on Spark DataFrames.  Operators read only the
columns they name, take the name of the text column as an argument, and say in
their docstrings what they do with nulls, empty texts and repeated rows.
``tidelake.llm.jobs`` binds them to Parquet tables in a folder.
"""
