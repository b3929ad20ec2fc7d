"""Change history: account upserts, type-2 history and incremental merges."""
