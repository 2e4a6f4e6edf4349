"""DataFrame -> DataFrame transforms: summaries, reports, data checks,
sliding windows and the temperature forecast."""
