"""DataFrame-to-DataFrame operators: cleaning, encoding, text features, similarity,
messages, pricing, serving merges and catalogue reports."""
