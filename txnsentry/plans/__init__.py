"""Plans: scoring, training, reports and the ready-made jobs over a folder of tables."""
