"""Column expressions. None triggers a shuffle, and all except XML parsing run in the JVM."""
