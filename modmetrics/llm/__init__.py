"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents, pages or vectors;
:mod:`modmetrics.llm.queries` applies them to the tables of a folder.
"""
