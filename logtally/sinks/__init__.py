"""Table writers: capped file counts, the empty-batch guard, partition replace, SQL append."""
