"""Preparing training data for language models: filtering, de-duplication,
text extraction, tokenization, archives and vector search over a corpus."""
