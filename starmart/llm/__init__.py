"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings) and a
``run_...`` function that applies it to the tables of a folder.  Spark reads,
partitions and shuffles the rows; where a step needs arrays, Arrow batches are
handled in blocks of bounded size inside the tasks.
"""
