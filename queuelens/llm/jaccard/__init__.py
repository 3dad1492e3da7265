"""Exact Jaccard self-join on word shingles, using set relations to prune comparisons.

The pruning follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""
