"""Build the workload report from the sales fact: service classes, standard hours and monthly matrices."""
