"""Operators that prepare text for training language models: personal data, line and passage
deduplication, tokens, chat records, quality rules, mixing, near duplicates and toxicity.

Every operator takes a DataFrame and the names of its id and text columns and returns its own
columns beside the id, so other columns of the input never clash with its results. A null text is
an empty text.
"""
