-- Every readings row, repeats included.
SELECT * FROM readings
