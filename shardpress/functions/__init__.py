"""Column expressions shared by the operators. All are built from Spark's own functions, so
they run in the JVM inside whole-stage code generation."""
