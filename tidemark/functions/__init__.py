"""Column expressions shared by the operators: open JSON, text rules, contracts."""
