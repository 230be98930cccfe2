"""Generic DataFrame steps: relational building blocks, quality gates, profiles, statistics, graph ranking."""
