"""Preparation of text corpora for training: each module is one operator on a table of documents or pages."""
