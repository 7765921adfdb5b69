"""End-to-end jobs, from sources to sinks. Each is a function that takes a ``Run``, its sources and its parameters."""
