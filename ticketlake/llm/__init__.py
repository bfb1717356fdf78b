"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and tokenisation.

Unless its docstring says otherwise, an operator returns one output row per input row, including duplicates, and no rows
for an empty input. It adds its result columns, replacing input columns of the same name, and passes all other columns
through. Null text is treated as an empty string, and text is never truncated.
"""
