"""Operators that turn crawled text into training data for language models.

Most take a DataFrame with an integer ``doc_id`` and a ``text`` column. Each module describes its
algorithm, and each operator documents how it handles nulls, empty texts and duplicate rows. For
all operators, empty input produces empty output, texts are never truncated, and extra columns may
have any name.
"""
