"""Analytics plans: pure DataFrame-to-DataFrame KPI definitions."""
