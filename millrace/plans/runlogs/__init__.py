"""Jobs that analyze text logs from multiple installations of the subscriber refresh."""
