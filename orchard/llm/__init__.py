"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface; the ready-made
queries over a folder of tables are in :mod:`orchard.llm.queries`.
"""
