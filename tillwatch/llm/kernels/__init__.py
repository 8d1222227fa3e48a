"""The steps that run inside a task, on one block of rows of bounded size."""
