"""Message decoding and encoding, windowed stream aggregates, and replay-safe sinks."""
