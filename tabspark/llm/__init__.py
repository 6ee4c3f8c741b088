"""Training-data preparation: deduplication, scoring, tokenisation, archives and mixing of text corpora."""
