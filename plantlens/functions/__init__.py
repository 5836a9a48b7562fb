"""Column expressions shared by the operators. All run inside whole-stage codegen."""
