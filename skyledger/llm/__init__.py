"""Operators that prepare training text: personal data, language, quality,
near duplicates, repeated passages, benchmark leaks, archives and tokens.

Each module holds one operator with its own general interface, and a job of
``(spark, data_dir)`` that applies it to a stored table."""
