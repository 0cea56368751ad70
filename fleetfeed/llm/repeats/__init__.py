"""Remove substrings that also occur in an earlier document, using one suffix array per shard."""
