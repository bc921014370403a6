"""Historical analysis of budgets, spend and exchange rates."""
