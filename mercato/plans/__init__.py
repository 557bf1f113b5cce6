"""Plans: jobs that compose sources and operators end to end, and the stored tables they publish."""
