"""Preparation of text corpora for language-model training.

Each module holds one operation on a DataFrame of documents, pages or
messages. `quarry.llm.queries` applies them to whole tables.
"""
