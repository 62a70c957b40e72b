"""Column expressions: pure functions from Columns to Columns, evaluated inside whole-stage codegen."""
