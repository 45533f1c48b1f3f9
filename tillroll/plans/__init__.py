"""Multi-step pipelines that persist intermediate tables and are safe to interrupt and rerun."""
