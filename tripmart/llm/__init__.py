"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents plus the names of its id and
text columns, reads only those two, and returns a DataFrame. Ids are expected
to be unique; what happens to repeated or missing ones is stated per operator.
"""
