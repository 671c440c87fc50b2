"""Column expressions built from native Spark functions, so evaluation stays in the JVM."""
