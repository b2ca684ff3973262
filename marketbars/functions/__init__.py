"""Column expressions used throughout the package (JVM-side, codegen-friendly)."""
