"""Operators that turn a web crawl into training data for language models.

They take a table of documents with an integer ``doc_id`` and a ``text``. Unless an operator
documents otherwise, null text is treated as empty, other columns are ignored regardless of name,
every row gets its own result (including duplicate rows and duplicate or null ids), text is never
truncated, and empty input produces empty output.
"""
