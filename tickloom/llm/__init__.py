"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization, packing and search.

Nothing else in the library imports this package. Its operators handle edge cases consistently: null text is treated as
an empty string, empty input produces an empty result, and extra columns pass through unless an output column of the
same name overwrites them.
"""
