"""Column-expression helpers. Each returns a native Spark ``Column`` so the
work stays inside whole-stage code generation."""
