"""Column rules: each takes and returns Spark Columns, evaluated inside whole-stage codegen."""
