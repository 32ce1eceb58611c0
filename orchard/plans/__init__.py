"""Domain jobs built from the operators: schedules, sales, orders, catalog, series."""
