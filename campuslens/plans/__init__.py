"""Plan-shaping helpers and the runnable jobs, one per query."""
