SELECT date_day FROM spine
