"""Column expression helpers. All use native Spark expressions and run in the JVM."""
