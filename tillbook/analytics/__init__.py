"""Dashboard KPIs and drill-down analyses."""
