"""The set-similarity join and the analyses built on it."""
