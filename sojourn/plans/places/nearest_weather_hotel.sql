-- The nearest hotel with weather within 25 km of each hotel without.
SELECT * FROM stand_ins
