"""Column expressions: claim ordering, code resolution, dates and ratios. All run inside the JVM."""
