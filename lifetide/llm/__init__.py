"""Preparing text corpora for language-model training: rules, links between
documents, archives, sharding and packing, each as Spark jobs over whole tables."""
