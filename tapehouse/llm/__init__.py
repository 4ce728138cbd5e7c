"""Text preprocessing for language-model training: extraction, filtering, deduplication, scoring, tokenising, packing."""
