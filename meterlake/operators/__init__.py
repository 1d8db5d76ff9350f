"""DataFrame operators: cleaning, gold aggregates, reports, meter series, sketches and models."""
