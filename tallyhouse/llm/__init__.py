"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing and scoring.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Spark handles
partitioning, shuffles and joins; within a task, Arrow and numpy process whole texts in batches of a few
megabytes. Nothing else in the library depends on this package.
"""
