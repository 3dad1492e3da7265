"""Near-duplicate detection for embeddings using NN-descent (Dong et al., 2011)."""
