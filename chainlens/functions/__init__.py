"""Column expressions shared by the reports: addresses, periods, fees, links."""
