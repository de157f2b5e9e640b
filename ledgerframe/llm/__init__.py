"""Operators for preparing text corpora as language-model training data.

Every operator takes a table of documents (``doc_id``, ``text`` and whatever
else it carries) and returns a DataFrame; see the module of each operator.
Nothing outside this subpackage depends on it.
"""
