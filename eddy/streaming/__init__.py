"""Structured Streaming forms of the operators: replayed sources, checkpointed state and exactly-once sinks."""
