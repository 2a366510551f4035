"""Access to the shared file system: folders, run journals and scratch space."""
