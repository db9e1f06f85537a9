"""Jobs that compose operators to read inputs and write results."""
