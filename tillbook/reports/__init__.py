"""Read-only analyses of sales, payroll and the catalog."""
