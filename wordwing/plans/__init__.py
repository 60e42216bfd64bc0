"""Query plan helpers that balance work across tasks: salted joins, blocked windows, checkpoints."""
