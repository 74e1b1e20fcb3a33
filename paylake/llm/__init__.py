"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface on DataFrames; :mod:`paylake.llm.jobs`
applies them to the tables of a data folder.
"""
