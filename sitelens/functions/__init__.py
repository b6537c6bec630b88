"""Column expressions. Everything here compiles to JVM expressions inside whole-stage codegen."""
