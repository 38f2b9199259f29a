"""Multi-step jobs with atomic commits."""
