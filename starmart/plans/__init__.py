"""Multi-step jobs that read from and write to table stores."""
