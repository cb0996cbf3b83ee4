"""Writers: landing batches, audit and run logs, versioned table stores."""
