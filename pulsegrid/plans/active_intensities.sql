-- Intensity of every active row of the merged minutes.
SELECT intensity FROM {all_minute_data} WHERE intensity > 0
