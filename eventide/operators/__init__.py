"""DataFrame-to-DataFrame operators; each works alike in batch jobs and micro-batches."""
