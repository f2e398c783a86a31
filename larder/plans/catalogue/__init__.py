"""The catalogue job: current listings enriched, linked to the certification registry, served as entities."""
