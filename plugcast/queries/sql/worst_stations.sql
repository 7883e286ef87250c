SELECT * FROM station_metrics WHERE worst_rank <= 10
