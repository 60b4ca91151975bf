"""Column expressions that clean and validate individual values. All run natively in the JVM."""
