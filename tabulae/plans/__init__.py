"""Runnable plans: the graph profile, the queries over a data folder and the jobs."""
