"""Jobs that compose operators, publish tables to a namespace and report their results."""
