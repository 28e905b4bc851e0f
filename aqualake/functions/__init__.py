"""Column helpers: JVM-side expressions that stay inside whole-stage codegen."""
