"""Column expressions: tokenisers, record codecs, strict parsing and time buckets."""
