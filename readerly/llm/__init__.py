"""Preparation of language-model training data: search, sharding, scans for
secrets and personal data, chat formatting, near-duplicates, toxicity,
tokenization and source mixing, as Spark jobs."""
