SELECT station_id, obs_date, (((k + 150) // 300) / 10.0)::DECIMAL(5,2) AS score_risque FROM kpi_k
