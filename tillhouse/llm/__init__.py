"""Prepare text corpora for language model training: archives, filters, deduplication and mixing.

Operators read the columns listed in their docstrings, usually ``doc_id`` and ``text``, and isolate all
others first, so extra columns cannot cause name collisions. Nothing else in the library imports this package.
"""
