"""Training-data operators: cleaning, scoring, deduplicating, mixing and packing text corpora."""
