"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless its docstring says otherwise, each operator handles edge cases as follows:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Each text is processed whole, so a task's memory use is proportional to its longest text.
* Reports have one row per input row, even when ids are null or rows are duplicated.
* Reports contain only their own columns, so extra input columns cannot cause name collisions.
  Operators that filter or rewrite documents preserve every input column, regardless of its name.
* Empty input produces an empty result with the usual schema.
"""
