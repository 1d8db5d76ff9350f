"""Column expressions: calendar keys, value cleaning, aggregate measures, labels, CSV fields."""
