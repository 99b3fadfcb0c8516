"""Tables maintained by Structured Streaming with exactly-once semantics. Late data is never dropped."""
