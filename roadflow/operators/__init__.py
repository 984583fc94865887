"""DataFrame-to-DataFrame transforms; each works on batch and, where noted, streaming input."""
