"""DataFrame-to-DataFrame operators. Each one handles any number of cohorts in a single plan."""
