"""Preparing text corpora for training: sharding, quality and toxicity models,
near-duplicate removal, language-model scores, source mixing, web archives,
repeated passages, benchmark decontamination, whitened embeddings, source audits
and document fingerprints."""
