"""Model architectures: their expected tensors and the per-batch computation they run inside a task."""
