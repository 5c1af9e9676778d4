"""DataFrame-to-DataFrame building blocks: cleaning, deduplication, ranking, joins and sketches."""
