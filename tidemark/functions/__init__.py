"""Column-expression helpers shared by the operators. All stay inside Spark's code generation."""
