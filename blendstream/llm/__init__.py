"""Building blocks for preparing language-model training data at scale."""
