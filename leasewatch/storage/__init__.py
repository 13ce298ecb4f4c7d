"""Storage for jobs: shared scratch space, versioned tables and the outbox."""
