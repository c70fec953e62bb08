SELECT day, day_of_week, workday, is_holiday FROM cal
