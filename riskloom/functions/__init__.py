"""Column expressions shared by the operators and jobs. All run natively in the JVM."""
