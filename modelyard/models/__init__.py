"""Components for running a model on a single batch within a task. Spark handles the batching."""
