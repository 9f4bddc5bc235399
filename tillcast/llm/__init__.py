"""Text corpus preprocessing for language model training.

Operators take documents as DataFrames with an integer ``doc_id`` column and a ``text`` column. Null
text is treated as an empty string, text is never truncated on read, and empty input produces empty
output. Other columns are ignored regardless of name; operators that return documents pass them
through.

Nothing else in the library imports this package.
"""
