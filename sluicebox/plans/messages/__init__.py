"""Text messages: ingestion, profiling, normalisation, rebalancing and spam classification."""
