"""Cat health monitoring on Spark, from the logs of self-cleaning litter boxes."""
