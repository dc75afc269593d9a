"""Training-data operators: deduplication, filtering, tokenization and chat formatting at corpus scale."""
