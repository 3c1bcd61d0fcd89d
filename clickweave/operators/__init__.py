"""DataFrame-to-DataFrame operators of the behaviour-log job."""
