"""Pure row-level and aggregate column expressions, evaluated in the JVM."""
