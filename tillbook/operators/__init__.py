"""Generic DataFrame operators with no payroll or product business logic."""
