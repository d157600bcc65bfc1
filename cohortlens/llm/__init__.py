"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, followed by a
named job that applies it to the stored ``documents`` or ``embeddings`` table.
Nothing else in the library imports this subpackage.
"""
