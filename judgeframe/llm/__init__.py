"""Operators for preparing text, pages and vectors as language-model training data.

Each module holds one operator with a general interface (a DataFrame and
column names in, a DataFrame out); :mod:`judgeframe.llm.queries` applies them
to the tables of a folder.
"""
