"""Models that are fitted and applied on Spark. Only their parameters leave the executors."""
