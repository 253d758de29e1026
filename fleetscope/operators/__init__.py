"""DataFrame-to-DataFrame operators over readings, envelopes, buckets and stored tables."""
