"""Training-data preparation: deduplication, tokenisation, quality and language models, packing.

Every operator takes DataFrames and returns DataFrames; nothing else in the library imports this subpackage.
"""
