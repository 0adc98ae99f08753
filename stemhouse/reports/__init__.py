"""Planning reports that compare actual production with budgets and forecasts."""
