"""Full-text search with stemming, prefix matching and BM25 ranking, over any table with an id and text."""
