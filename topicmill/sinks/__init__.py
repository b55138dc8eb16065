"""Text and table writers for vocabularies, mixtures, topic words and top topics."""
