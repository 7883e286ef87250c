SELECT * FROM station_hour_panel WHERE session_count > 0
