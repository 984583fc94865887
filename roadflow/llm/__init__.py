"""Jobs that prepare text for training language models: deduplication, search, labelling, tokenisation."""
