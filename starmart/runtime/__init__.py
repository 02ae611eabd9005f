"""What the jobs need from their surroundings: a session, shared storage, sizes and threads."""
