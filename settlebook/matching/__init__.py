"""Record linkage for unreliable ids: cross-source matching, unmatched payments and document clustering."""
