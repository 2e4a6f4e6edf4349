"""The live consumer, its idempotent sinks, and archive replay."""
