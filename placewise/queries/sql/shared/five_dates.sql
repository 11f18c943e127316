SELECT study_date AS anchor_date, offset_days, study_date + offset_days AS date
FROM study_dates, (VALUES (14), (7), (0), (-7), (-14)) offsets(offset_days)
