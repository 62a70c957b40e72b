"""End-to-end jobs (staging, daily fact, scheduled run) and the named queries built on them."""
