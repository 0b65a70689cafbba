"""Models and estimates: risk scores, cost imputation, plan segments, forecasts and the effect of rejections on fills."""
