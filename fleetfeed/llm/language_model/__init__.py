"""A smoothed trigram language model of a full corpus, stored in sharded Elias-Fano tries."""
