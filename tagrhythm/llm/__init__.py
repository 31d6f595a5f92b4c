"""Operators that prepare text for training language models. The sensor jobs don't depend on them.

Unless documented otherwise, an operator takes a DataFrame with an integer ``doc_id`` and a string ``text``
and returns its rows with result columns added. All operators follow these rules:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through. A result column overwrites an input column of the same name.
- Duplicate rows, and rows with a null or duplicate ``doc_id``, count as separate documents.
- An empty input produces an empty result.
"""
