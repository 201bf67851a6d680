"""Provider attribution and network analysis."""
