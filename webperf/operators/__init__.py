"""DataFrame-to-DataFrame operators of the field, audit and occurrence jobs."""
