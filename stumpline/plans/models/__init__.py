"""Rating, forecasting and estimation models fitted to the feeds."""
