"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenising, packing."""
