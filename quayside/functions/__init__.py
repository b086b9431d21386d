"""Native column expressions: each takes columns, returns a column and runs entirely in the JVM."""
