"""Domain plans: staging, dimensions, facts, analyses, loads, the warehouse and the monthly load."""
