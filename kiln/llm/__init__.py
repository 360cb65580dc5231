"""Preparing text corpora for language-model training: repeated passages, near
duplicates, toxicity, secrets, mixtures, shards, packing, archives and vector
search, each as Spark jobs."""
