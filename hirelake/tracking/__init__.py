"""Change tracking across job-board snapshots: edits, closures and staleness."""
