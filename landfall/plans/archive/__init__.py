"""Object store inventory, archived payload profiling and file copy jobs."""
