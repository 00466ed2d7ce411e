"""Column expressions for timestamps and measurements. All use built-in functions and support code generation."""
