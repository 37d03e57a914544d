"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames.  Texts are handled whole, as UTF-8;
a null text counts as an empty one.  Columns that an operator does not need are ignored, so
tables may carry any others.
"""
