"""A full-corpus trigram language model, stored as Elias-Fano tries in memory-mapped shards.

The tries follow Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram
Datasets", 2017.
"""
