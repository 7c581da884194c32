"""Training and scoring of one model per region, with all regions processed in the same Spark jobs."""
