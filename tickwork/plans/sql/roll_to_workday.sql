SELECT day, next_workday, prev_workday FROM rolls
