"""DataFrame operators: cleaning, audit, summaries, sketches, joins and models."""
