"""Text-corpus preparation: deduplication, quality, safety, extraction, tokenizing, packing."""
