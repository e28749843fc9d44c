"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents or web pages;
``jobs`` applies them to whole tables with production parameters.
"""
