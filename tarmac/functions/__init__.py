"""Column expressions: JVM-side building blocks, no Python in the row path."""
