"""Models fitted on flight data and tf-idf vectors."""
