"""Operators for building language-model training data: packing, pseudonyms, deduplication,
quality, language and toxicity scores, decontamination, token counts and vector search."""
