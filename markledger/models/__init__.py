"""Statistical models and solvers for ratings, forecasts, clustering and timetabling."""
