-- The least-squares yearly curve of each hotel with temperatures in nine months of the year.
SELECT * FROM seasonal_curves
