"""DataFrame transformations shared by the batch and streaming jobs. None of them writes output."""
