"""Jobs that apply batches of changes. The input is never modified, so reruns are idempotent."""
