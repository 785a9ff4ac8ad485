"""Structured Streaming jobs: landing files in, exactly-once committed outputs, restartable from checkpoints."""
