"""Column expressions: hashes, labels, durations, epoch conversions, JSON codecs, names."""
