"""Composed plans: from the delivered tables to each result, and the staged,
incremental and historical forms of the job."""
