"""Column expressions. Each function takes and returns ``Column`` objects, so it
stays inside whole-stage code generation."""
