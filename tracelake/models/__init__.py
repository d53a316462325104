"""What runs inside a task when a job calls a chat model or a scorer."""
