"""Feed readers, plus storage and naming for the tables built from the feeds."""
