"""Preparation of large text corpora for language-model training, as Spark jobs."""
