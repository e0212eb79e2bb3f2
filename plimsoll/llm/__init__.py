"""Prepare a text corpus for training language models.

Documents are rows with a bigint `doc_id` and a string `text`. Unless documented otherwise, each
operator preserves all input rows and columns and appends its output columns, replacing any with the
same name. A *word* is a sequence of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Nothing else in the library depends on this package.
"""
