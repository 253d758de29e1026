"""The live path as Structured Streaming queries, and readers of the tables they keep."""
