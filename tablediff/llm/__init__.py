"""Preparing text corpora for training: filtering, deduplication, archiving, formatting,
tokenising and packing, each as a Spark job over whole tables."""
