"""Column expressions. They trigger no reads and are evaluated in the JVM."""
