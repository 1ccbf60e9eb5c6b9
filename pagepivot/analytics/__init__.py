"""Analytics over the snapshot history: load health, rule maintenance, layout changes and links."""
