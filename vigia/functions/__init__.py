"""Column expressions: text normalisation, calendar keys and numeric helpers."""
